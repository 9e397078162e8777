"""Find watch list candidates: card-address pairs that behave like those already listed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import is_non_empty
from cardsieve.models.classifier import Classifier
from cardsieve.models.features import PAIR_FEATURES, build_pair_features
from cardsieve.operators.screening import mark_listed_groups
from cardsieve.schemas import ADDRESS, CARD, PAIR
from cardsieve.sources.scratch import materialize


def find_candidate_pairs(
    transactions: DataFrame,
    watch_list: DataFrame,
    recall: float = 0.5,
    min_lift: float = 2.0,
) -> DataFrame:
    """Return unlisted pairs that resemble listed ones, with their `txn_count`, `score` and `lift`.

    Uses positive-unlabeled learning, so no analyst labels are needed. A classifier is trained to
    separate listed pairs from the rest, which include unreported fraud; its score then ranks pairs
    by fraud probability (Elkan and Noto, "Learning Classifiers from Only Positive and Unlabeled
    Data", 2008). `lift` is the score divided by the fraction of pairs that are listed.

    The score threshold is chosen to achieve `recall` on the listed pairs, so roughly that fraction
    of similar unreported pairs is returned. Candidates must also reach `min_lift`, so the result
    is empty when listed pairs are indistinguishable from the rest.
    """
    features = build_pair_features(transactions).filter(
        is_non_empty(CARD) & is_non_empty(ADDRESS)
    )
    pairs = materialize(mark_listed_groups(features, watch_list), "pairs")
    scored = pairs.withColumn(
        "score", Classifier.fit(pairs, PAIR_FEATURES, "listed").probability()
    )

    is_listed, score = F.col("listed"), F.col("score")
    threshold, base_rate = scored.agg(
        F.percentile_approx(F.when(is_listed, score), 1 - recall),
        F.avg(is_listed.cast("double")),
    ).first()
    lift = F.try_divide(score, F.lit(base_rate))
    candidates = scored.filter(
        ~is_listed & (score >= F.lit(threshold)) & (lift >= min_lift)
    )
    return candidates.select(*PAIR, "txn_count", "score", lift.alias("lift"))
