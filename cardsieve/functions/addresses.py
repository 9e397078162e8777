"""Column expressions for IPv4 addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.text import is_full_match

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED_QUAD_WITH_PORT = r"[0-9]++(?:\.[0-9]++){3}(?::[0-9]++)?"
_PORT_OR_LEADING_ZEROS = r":[0-9]+\z|(?<![0-9])0+(?=[0-9])"


def is_ipv4(address: Column | str) -> Column:
    """Return true for four dot-separated octets (0 to 255) without leading zeros."""
    return is_full_match(address, rf"{_OCTET}(?:\.{_OCTET}){{3}}")


def get_subnet(address: Column | str) -> Column:
    """Return the /24 subnet of a well-formed address, such as '10.1.2.0/24'."""
    return F.concat(F.substring_index(address, ".", 3), F.lit(".0/24"))


def clean_address(address: Column | str) -> Column:
    """Remove all spaces, then strip the port and leading zeros from dotted-quad addresses."""
    stripped = F.replace(address, F.lit(" "))
    # Most addresses are already clean, so cheap substring checks let them skip both regexes.
    needs_cleanup = (
        stripped.startswith("0") | stripped.contains(".0") | stripped.contains(":")
    )
    return F.when(
        needs_cleanup & is_full_match(stripped, _DOTTED_QUAD_WITH_PORT),
        F.regexp_replace(stripped, _PORT_OR_LEADING_ZEROS, ""),
    ).otherwise(stripped)
