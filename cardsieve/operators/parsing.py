"""Parse the lines of transaction and watch-list files into records.

No line is dropped silently: each parser has a companion function that returns its rejected lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import get_field, field_count, has_field, strip_whitespace
from cardsieve.operators.skew import skew_safe_join
from cardsieve.schemas import TRANSACTION_FIELDS, WATCH_LIST_FIELDS
from cardsieve.sizes import materialize_if_large

# Maximum character lengths of the card, address and status columns in the stored watch list.
WATCH_LIST_WIDTHS = (25, 20, 2)


class MalformedLineError(ValueError):
    """Raised during strict parsing when a transaction line has too few fields."""


def split_transaction_lines(lines: DataFrame) -> DataFrame:
    """Split each `line`, adding its `field_count`, first three fields and a `malformed` flag.

    Missing fields are null, empty fields stay empty, and extra fields are ignored.
    """
    return lines.select(
        "*",
        field_count("line").alias("field_count"),
        *_extract_fields("line", TRANSACTION_FIELDS),
        (~has_field("line", len(TRANSACTION_FIELDS))).alias("malformed"),
    )


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Return the card, address and state of every well-formed line."""
    return (
        split_transaction_lines(lines)
        .filter(~F.col("malformed"))
        .select(*TRANSACTION_FIELDS)
    )


def malformed_transaction_lines(lines: DataFrame) -> DataFrame:
    """Return the rows of `lines` that have fewer than three fields, unchanged."""
    return split_transaction_lines(lines).filter("malformed").select(*lines.columns)


def require_well_formed(lines: DataFrame) -> None:
    """Raise `MalformedLineError` if any transaction line is malformed.

    The message gives one such line's location but omits its text, which may contain a card number.
    """
    example = malformed_transaction_lines(lines).drop("line").first()
    if example is not None:
        raise MalformedLineError(
            f"a line has fewer than three fields: {example.asDict()}"
        )


def validate_watch_list_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered watch-list lines and add a rejection `reason`, null for accepted lines.

    Line 1 of a file is always treated as its header, and the next blank line ends the file. The
    first applicable reason is reported, in this order: 'header', 'blank', 'after_blank',
    'field_count' and 'too_long'.
    """
    stripped = lines.withColumn("_text", strip_whitespace("line"))
    is_blank = F.col("_text") == ""
    line_no = F.col("line_no")
    blank_lines = stripped.filter(is_blank & (line_no > 1))
    file_ends = materialize_if_large(
        blank_lines.groupBy("file_id").agg(F.min(line_no).alias("_end")), "file-ends"
    )
    reason = (
        F.when(line_no == 1, "header")
        .when(is_blank, "blank")
        .when(line_no > F.col("_end"), "after_blank")
        .when(~field_count("_text").between(2, 3), "field_count")
    )
    for name, width in zip(WATCH_LIST_FIELDS, WATCH_LIST_WIDTHS):
        reason = reason.when(F.length(name) > width, "too_long")
    return (
        skew_safe_join(stripped, file_ends, ["file_id"], "left")
        .select("*", *_extract_fields("_text", WATCH_LIST_FIELDS))
        .select(*lines.columns, *WATCH_LIST_FIELDS, reason.alias("reason"))
    )


def get_accepted_entries(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted entries, including duplicates. Two-field lines have a null status."""
    return validated_lines.filter(F.isnull("reason")).select(*WATCH_LIST_FIELDS)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and raw text."""
    return validated_lines.filter(F.isnotnull("reason")).select(
        "file_id", "line_no", "reason", "line"
    )


def _extract_fields(line_col: str, names: Sequence[str]) -> list[Column]:
    return [
        get_field(line_col, position).alias(name)
        for position, name in enumerate(names, start=1)
    ]
