"""Train a fraud model on analyst labels and score payments from their behavioral features."""

import logging
from datetime import timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import DAY, to_micros
from cardsieve.models import features
from cardsieve.models.classifier import Classifier, area_under_roc
from cardsieve.models.features import TIME_FEATURES, PAIR_FEATURES, PAYMENT_FEATURES
from cardsieve.operators.payments import get_labelled_payments, get_latest_deliveries
from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.schemas import PAIR
from cardsieve.sources.files import Folder
from cardsieve.sources.scratch import materialize

log = logging.getLogger(__name__)

EVALUATION_FILE = "evaluation.json"


def split_labels_by_time(labels: DataFrame, holdout: timedelta = 14 * DAY) -> DataFrame:
    """Return non-null labels with a `split`: 'test' if within `holdout` of the latest review.

    A time-based split mirrors production, where the model scores data newer than its training set.
    """
    reviewed_at = F.unix_micros("reviewed_at")
    latest_review = labels.agg(F.max(reviewed_at)).first()[0] or 0
    split = F.when(reviewed_at > latest_review - to_micros(holdout), "test").otherwise(
        "train"
    )
    return labels.filter(F.isnotnull("is_fraud")).select(
        "txn_id", "is_fraud", split.alias("split")
    )


class FraudScorer:
    """Trains and applies fraud models on `transactions`. The watch list is not used."""

    def __init__(self, transactions: DataFrame):
        self._pairs = materialize(
            features.build_pair_features(transactions), "pair-features"
        )
        self._deliveries = features.with_time_features(transactions).select(
            "txn_id", *PAIR, *TIME_FEATURES, "received_at"
        )
        self._hot_pairs = HotKeys(self._deliveries, PAIR)

    def train(self, labels: DataFrame, model_path: str) -> float | None:
        """Fit a model on the 'train' split, save it, and return its ROC AUC on the other labels.

        The AUC is also logged and written, along with the feature names, to the model's
        `evaluation.json`.
        """
        labeled = get_labelled_payments(self._deliveries, labels)
        enriched = skew_safe_join(labeled, self._pairs, PAIR, hot=self._hot_pairs)
        examples = materialize(
            enriched.select(*PAYMENT_FEATURES, "is_fraud", "split"), "examples"
        )
        is_training = F.col("split") == "train"
        classifier = Classifier.fit(
            examples.filter(is_training), PAYMENT_FEATURES, "is_fraud"
        )
        classifier.model.write().overwrite().save(model_path)

        predictions = examples.filter(~is_training).withColumn(
            "score", classifier.probability()
        )
        test_auc = area_under_roc(predictions, "is_fraud")
        log.info("area under the ROC curve on the test verdicts: %s", test_auc)
        evaluation = {"test_auc": test_auc, "features": PAYMENT_FEATURES}
        Folder(labels.sparkSession, model_path).create_json(EVALUATION_FILE, evaluation)
        return test_auc

    def payments(self) -> DataFrame:
        """Return the latest record for each payment, with the columns that `score` expects."""
        return get_latest_deliveries(self._deliveries)

    def score(self, payments: DataFrame, model_path: str) -> DataFrame:
        """Add a `score` from 0 to 1 to any subset of `self.payments()` using a saved model."""
        classifier = Classifier(
            LogisticRegressionModel.load(model_path), PAYMENT_FEATURES
        )
        pairs = self._pairs.select(
            *PAIR, classifier.evidence(PAIR_FEATURES).alias("evidence")
        )
        score = classifier.probability(
            F.col("evidence") + classifier.evidence(TIME_FEATURES)
        )
        enriched = skew_safe_join(payments, pairs, PAIR, hot=self._hot_pairs)
        return enriched.select(*payments.columns, score.alias("score"))


def train_and_score(
    transactions: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, then return each payment's `split` and `score` from that model."""
    scorer = FraudScorer(transactions)
    split_labels = split_labels_by_time(labels)
    scorer.train(split_labels, model_path)
    payments = (
        scorer.payments()
        .join(split_labels, "txn_id", "left")
        .fillna("unlabeled", ["split"])
    )
    return scorer.score(payments, model_path).select("txn_id", "split", "score")
