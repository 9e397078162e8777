"""Classify cards using a user-defined rule table: `rule_no`, `vendor` and a list of `prefixes`.

Prefixes are literal strings and may overlap. Prefix lengths are probed in order of first
appearance in the rules, so the selected prefix is not necessarily the longest match. A prefix that
appears in several rules resolves to the highest `rule_no`. Every lookup is an equi-join on the
card's leading characters, which avoids a cross join of cards and rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.skew import skew_safe_join
from cardsieve.schemas import CARD
from cardsieve.sizes import fits_broadcast

MAX_CHAINED_LOOKUPS = 19

_CARD_PREFIX = "_stem"
_MATCH_COLUMNS = ("matched_prefix", "vendor")


class RuleTable:
    """User-defined prefix rules. Only the distinct prefix lengths are kept on the driver."""

    def __init__(self, rules: DataFrame):
        self._declared = rules.select(
            "rule_no", "vendor", F.posexplode("prefixes").alias("position", "prefix")
        ).filter(F.isnotnull("prefix"))
        first_positions = self._declared.groupBy(F.length("prefix")).agg(
            F.min(F.struct("rule_no", "position"))
        )
        position_by_length = dict(first_positions.collect())
        self.probed_lengths: list[int] = sorted(
            position_by_length, key=position_by_length.get
        )

    def index(self) -> DataFrame:
        """Return one row per distinct prefix, with its length, probe order and owning rule."""
        length = F.length("prefix")
        return (
            self._declared.groupBy("prefix")
            .agg(F.max(F.struct("rule_no", "vendor")).alias("owner"))
            .select(
                "prefix",
                length.alias("prefix_length"),
                self._probe_order(length).alias("probe_order"),
                "owner.*",
            )
        )

    def classify(self, transactions: DataFrame) -> DataFrame:
        """Add `matched_prefix` and `vendor` to every transaction.

        If the selected rule has no vendor name, `vendor` is null and no other prefix is tried.
        An index within the broadcast threshold is probed once per length, without shuffling the
        transactions. A larger index is resolved once per distinct card prefix.
        """
        index = self.index().select(
            "prefix", "probe_order", F.nullif("vendor", F.lit("")).alias("vendor")
        )
        if 0 < len(self.probed_lengths) <= MAX_CHAINED_LOOKUPS and fits_broadcast(
            index
        ):
            classified = self._probe_broadcast(transactions, index)
        else:
            classified = self._probe_shuffled(transactions, index)
        return classified.select(*transactions.columns, *_MATCH_COLUMNS)

    def overridden(self, transactions: DataFrame) -> DataFrame:
        """Return each rule's prefixes that match more transactions than they are selected for."""
        rule_prefixes = self._declared.select("rule_no", "prefix", "vendor").distinct()
        index = self.index()
        card_prefix_counts = transactions.groupBy(self._stem()).agg(
            F.count("*").alias("rows")
        )
        matches = self._hits(card_prefix_counts, index.select("prefix", "probe_order"))
        match_counts = matches.groupBy("prefix").agg(
            F.sum("rows").alias("matched_rows")
        )
        selected_counts = (
            matches.groupBy(_CARD_PREFIX, "rows")
            .agg(F.min_by("prefix", "probe_order").alias("prefix"))
            .groupBy("prefix")
            .agg(F.sum("rows").alias("won_rows"))
            .join(index.select("prefix", "rule_no"), "prefix")
        )
        return (
            skew_safe_join(rule_prefixes, match_counts, ["prefix"])
            .join(selected_counts, ["rule_no", "prefix"], "left")
            .fillna(0, ["won_rows"])
            .filter(F.col("won_rows") < F.col("matched_rows"))
        )

    def _probe_broadcast(self, transactions: DataFrame, index: DataFrame) -> DataFrame:
        lookup = F.broadcast(index.select("prefix", "vendor"))
        null_columns = dict.fromkeys(_MATCH_COLUMNS, F.lit(None).cast("string"))
        result = transactions.withColumns({"_length": F.length(CARD), **null_columns})
        for length in self.probed_lengths:
            should_probe = F.isnull("matched_prefix") & (F.col("_length") >= length)
            join_key = F.when(should_probe, F.substring(CARD, 1, length))
            result = (
                result.join(
                    lookup.toDF("_prefix", "_vendor"),
                    join_key == F.col("_prefix"),
                    "left",
                )
                .withColumn("matched_prefix", F.coalesce("matched_prefix", "_prefix"))
                .withColumn("vendor", F.coalesce("vendor", "_vendor"))
                .drop("_prefix", "_vendor")
            )
        return result

    def _probe_shuffled(self, transactions: DataFrame, index: DataFrame) -> DataFrame:
        with_prefix = transactions.select("*", self._stem())
        first_matches = (
            self._hits(with_prefix.select(_CARD_PREFIX).distinct(), index)
            .groupBy(_CARD_PREFIX)
            .agg(F.min_by("prefix", "probe_order"), F.min_by("vendor", "probe_order"))
            .toDF(_CARD_PREFIX, *_MATCH_COLUMNS)
        )
        return skew_safe_join(with_prefix, first_matches, [_CARD_PREFIX], "left")

    def _hits(self, card_prefixes: DataFrame, index: DataFrame) -> DataFrame:
        """Return one row for each card prefix and each indexed prefix that it starts with."""
        probes = card_prefixes.withColumn("_length", F.explode(self._lengths()))
        valid_probes = probes.filter(F.length(_CARD_PREFIX) >= F.col("_length"))
        candidates = valid_probes.withColumn("prefix", F.left(_CARD_PREFIX, "_length"))
        return skew_safe_join(candidates, index, ["prefix"])

    def _stem(self) -> Column:
        """Truncate the card number to the maximum prefix length; the rest cannot affect a match."""
        return F.left(CARD, F.lit(max(self.probed_lengths, default=0))).alias(
            _CARD_PREFIX
        )

    def _lengths(self) -> Column:
        return F.lit(self.probed_lengths).cast("array<int>")

    def _probe_order(self, length: Column) -> Column:
        return F.array_position(self._lengths(), length).cast("int")
