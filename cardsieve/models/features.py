"""Build pair and payment features from card and address activity across all transactions.

Transactions are pre-aggregated to one row per card-address pair and state. All profiles are
derived from those rows, so the full table is shuffled once regardless of the number of features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import is_night
from cardsieve.operators.skew import HotKeys, skew_safe_join
from cardsieve.schemas import ADDRESS, CARD, PAIR
from cardsieve.sources.scratch import materialize

_ENTITY_COLUMNS = {"card": CARD, "address": ADDRESS}
_METRICS = ("volume", "states", "night_share", "lifetime")

PAIR_FEATURES = (
    *(
        f"{entity}_{metric}"
        for entity in ("pair", *_ENTITY_COLUMNS)
        for metric in _METRICS
    ),
    *(f"{entity}_partners" for entity in _ENTITY_COLUMNS),
    *(f"share_of_{entity}" for entity in _ENTITY_COLUMNS),
)
TIME_FEATURES = ("at_night",)
PAYMENT_FEATURES = (*PAIR_FEATURES, *TIME_FEATURES)


def build_pair_features(transactions: DataFrame) -> DataFrame:
    """Return one row per pair with its `txn_count` and `PAIR_FEATURES`, all non-null."""
    activity = materialize(_activity_by_pair_and_state(transactions), "activity")
    pair_aggs = _merge_activity(F.col("activity")).alias("pair"), F.count("*").alias(
        "states_of_pair"
    )
    pairs = enriched = materialize(
        activity.groupBy(*PAIR).agg(*pair_aggs), "pair-activity"
    )
    for entity, key in _ENTITY_COLUMNS.items():
        entity_states = activity.select(key, "state").distinct()
        state_counts = entity_states.groupBy(key).agg(
            F.count("*").alias(f"states_of_{entity}")
        )
        profiles = (
            pairs.groupBy(key)
            .agg(_merge_activity(F.col("pair")).alias(entity))
            .join(state_counts, key)
        )
        enriched = skew_safe_join(enriched, profiles, [key], hot=HotKeys(pairs, [key]))
    return enriched.select(
        *PAIR, F.col("pair.rows").alias("txn_count"), *_pair_feature_columns()
    )


def with_time_features(payments: DataFrame) -> DataFrame:
    """Add `TIME_FEATURES` and fill null join keys to match `build_pair_features`."""
    at_night = F.when(is_night("txn_time"), 1.0).otherwise(0.0)
    return _fill_nulls(payments).withColumn("at_night", at_night)


def _fill_nulls(transactions: DataFrame) -> DataFrame:
    """Replace null pair keys with empty strings so those rows still join to their features."""
    return transactions.fillna("", list(PAIR))


def _activity_by_pair_and_state(transactions: DataFrame) -> DataFrame:
    activity = F.struct(
        F.count("*").alias("rows"),
        F.count_if(is_night("txn_time")).alias("night_rows"),
        F.min(F.unix_seconds("txn_time")).alias("first_second"),
        F.max(F.unix_seconds("txn_time")).alias("last_second"),
    )
    return (
        _fill_nulls(transactions)
        .groupBy(*PAIR, "state")
        .agg(activity.alias("activity"))
    )


def _merge_activity(activity: Column) -> Column:
    """Aggregate a group's activity structs, adding the input row count as `partners`."""
    return F.struct(
        F.sum(activity["rows"]).alias("rows"),
        F.sum(activity["night_rows"]).alias("night_rows"),
        F.min(activity["first_second"]).alias("first_second"),
        F.max(activity["last_second"]).alias("last_second"),
        F.count("*").alias("partners"),
    )


def _pair_feature_columns() -> list[Column]:
    features = {}
    for entity in ("pair", *_ENTITY_COLUMNS):
        activity = F.col(entity)
        lifetime_seconds = F.coalesce(
            activity["last_second"] - activity["first_second"], F.lit(0)
        )
        features |= {
            f"{entity}_volume": F.log(activity["rows"]),
            f"{entity}_states": F.log(f"states_of_{entity}"),
            f"{entity}_night_share": activity["night_rows"] / activity["rows"],
            f"{entity}_lifetime": F.log1p(lifetime_seconds),
        }
    for entity in _ENTITY_COLUMNS:
        features |= {
            f"{entity}_partners": F.log(f"{entity}.partners"),
            f"share_of_{entity}": F.col("pair.rows") / F.col(f"{entity}.rows"),
        }
    return [features[name].alias(name) for name in PAIR_FEATURES]
