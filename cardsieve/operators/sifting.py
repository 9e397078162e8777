"""Screen raw transaction lines in a single pass.

Text must be read and decompressed in full, making it by far the most expensive input. A job needs
only two small subsets: malformed lines and matches. `screen_lines` returns both in one DataFrame.
Once that is materialized, `get_malformed_lines` and `get_matches` split it without rescanning text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.vendors import (
    STANDARD_RULES,
    VendorRules,
    has_vendor,
    get_vendor,
)
from cardsieve.operators import screening
from cardsieve.operators.parsing import split_transaction_lines
from cardsieve.operators.prefilter import CANDIDATE_COLUMN, Lookup
from cardsieve.operators.skew import skew_safe_join
from cardsieve.schemas import CARD, FLAGGED_FIELDS, PAIR
from cardsieve.sources.scratch import materialize


def screen_lines(
    lines: DataFrame, watch_list: DataFrame, rules: VendorRules = STANDARD_RULES
) -> DataFrame:
    """Return the malformed lines and the listed lines that have a vendor.

    Only malformed lines keep their raw text in `line`.
    """
    return screen_lines_with_lookup(
        lines, Lookup.of(entries_with_vendor(watch_list, rules), PAIR), rules
    )


def entries_with_vendor(watch_list: DataFrame, rules: VendorRules) -> DataFrame:
    """Count watch list entries per pair, for cards that have a vendor.

    Matching lines have the same card, so the rules are applied to the much smaller watch list.
    """
    return screening.count_entries_per_pair(watch_list.filter(has_vendor(CARD, rules)))


def screen_lines_with_lookup(
    lines: DataFrame, lookup: Lookup, rules: VendorRules
) -> DataFrame:
    """Like `screen_lines`, using a lookup built from `entries_with_vendor`."""
    is_malformed = F.col("malformed")
    parsed = split_transaction_lines(lines).drop("field_count")
    parsed = parsed.withColumn("line", F.when(is_malformed, F.col("line")))
    if not lookup.is_small:
        # Materialize so that the shuffle join's hot key sampling does not rescan the text.
        candidates = lookup.mark_suspects(parsed).filter(
            is_malformed | F.col(CANDIDATE_COLUMN)
        )
        parsed = materialize(candidates, "suspects")
    return (
        skew_safe_join(parsed, lookup.table, PAIR, "left")
        .filter(is_malformed | F.isnotnull("entries"))
        .withColumn("vendor", get_vendor(CARD, rules))
        .select(*lines.columns, *FLAGGED_FIELDS, "entries")
    )


def get_malformed_lines(screened: DataFrame) -> DataFrame:
    """Return the malformed lines as they were passed to `screen_lines`."""
    return screened.filter(F.isnotnull("line")).drop(*FLAGGED_FIELDS, "entries")


def get_matches(screened: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return listed transactions in the `screening.match` format, with `passthrough_cols` first."""
    return screened.filter(F.isnull("line")).select(
        *passthrough_cols, *FLAGGED_FIELDS, "entries"
    )
