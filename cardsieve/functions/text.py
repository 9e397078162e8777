"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind anchors the trailing match to the start of a whitespace run, keeping it linear.
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def is_non_empty(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty. The result is never null."""
    return F.isnotnull(text) & (F.octet_length(text) > 0)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return true if `pattern` matches the entire text, including any trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_state_code(state: Column | str) -> Column:
    """Return true for exactly two uppercase ASCII letters."""
    return is_full_match(state, "[A-Z]{2}")


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def field_count(line: Column | str) -> Column:
    """Count comma-separated fields, including empty ones. Quotes have no special meaning."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def has_field(line: Column | str, position: int) -> Column:
    """Return true if a comma-separated line has a field at the 1-based `position`."""
    if position == 1:
        return F.isnotnull(line)
    return F.octet_length(F.substring_index(line, ",", position - 1)) < F.octet_length(
        line
    )


def get_field(line: Column | str, position: int) -> Column:
    """Return the comma-separated field at 1-based `position`, or null. Later fields aren't read."""
    up_to_field = F.substring_index(line, ",", position)
    if position == 1:
        return up_to_field
    return F.when(has_field(line, position), F.substring_index(up_to_field, ",", -1))


def utf8_size(*texts: Column | str) -> Column:
    """Return the total UTF-8 size of the texts in bytes, counting nulls as zero."""
    sizes = (F.coalesce(F.octet_length(text), F.lit(0)) for text in texts)
    return sum(sizes, F.lit(0).cast("bigint"))
