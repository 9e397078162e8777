"""Tests for column expressions, using synthetic card numbers and IP addresses."""

import hashlib
import hmac
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from cardsieve.functions import addresses, cards, text, times, vendors
from tests.awkward_tables import CARDS
from tests.helpers import settings


@pytest.fixture
def check(spark):
    def check(expression, expected: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {data_type}"
        )
        results = (row[0] for row in input_df.select(expression).collect())
        assert dict(zip(expected, results)) == expected

    return check


def test_standard_prefixes_are_literal_and_untrimmed(check):
    known = {
        "4": "visa",
        "35": "jcb16",
        "2131": "jcb15",
        "222%9": "mastercard",
        "56##1": "maestro",
    }
    unknown = ["", "3", "601", "53", "5612", "2221", "302", " 4111", "４1", None]
    check(vendors.get_vendor("x"), known | dict.fromkeys(unknown))


def test_prefix_lengths_are_tried_in_order_of_first_use(check):
    rules = {"short": ["41"], "long": ["4111", "5111"], "shortest": ["5"]}
    check(
        vendors.get_vendor("x", rules),
        {"4111": "short", "5111": "long", "52": "shortest"},
    )
    check(
        vendors.get_matched_prefix("x", rules),
        {"4111": "41", "5111": "5111", "6": None},
    )


def test_duplicate_prefix_uses_last_vendor_even_if_unnamed(check):
    rules = {"first": ["41", "42"], "second": ["41"], "": ["42"], "wide": ["4"]}
    check(vendors.get_vendor("x", rules), {"41": "second", "42": None, "43": "wide"})
    check(vendors.get_vendor("x", {}), {"41": None})


@pytest.mark.parametrize(
    "rules",
    [
        vendors.STANDARD_RULES,
        {
            "": ["40", "5"],
            "any": ["4", "51", "4000"],
            "odd": [" ", "10.", '4"00\\', "- ", "4é"],
        },
        {"": ["3"], "all": [""]},
        {},
    ],
)
def test_has_vendor_is_consistent_with_get_vendor(check, rules):
    is_consistent = vendors.has_vendor("x", rules) == F.isnotnull(
        vendors.get_vendor("x", rules)
    )
    check(is_consistent, dict.fromkeys([*CARDS, "10x"], True) | {None: None})


def test_field_parsing_matches_str_split(check):
    lines = [
        "".join(chars) for length in range(6) for chars in product(',é"', repeat=length)
    ]
    check(text.field_count("x"), {line: len(line.split(",")) for line in lines})
    first_three = F.array(*(text.get_field("x", position) for position in (1, 2, 3)))
    check(first_three, {line: [*line.split(","), None, None][:3] for line in lines})


def test_wildcard_prefix_matching(check):
    expected = {
        "5612": "maestro",
        "561": None,
        "56##": None,
        "222": "mastercard",
        "4": "visa",
    }
    check(vendors.get_vendor_by_pattern("x"), expected)


def test_masks_last_nine_characters(check):
    mask = "*" * 9
    expected = {"": mask, "123456789": mask, "😀é23456789😀": "😀é" + mask, None: None}
    check(cards.mask_card("x"), expected | {"180000000000002": "180000" + mask})


@pytest.mark.parametrize(
    "key", [b"", b"made-up test key", bytes(range(64)), bytes(range(200))]
)
def test_card_token_matches_standard_hmac(check, key):
    card_numbers = ["4000000000000002", "", "4é😀"]
    expected = {
        card: hmac.new(key, card.encode(), hashlib.sha256).hexdigest()
        for card in card_numbers
    }
    check(cards.tokenize_card("x", key), expected | {None: None})


def test_checksum_status(check):
    malformed = ["79927398713", "4000000000000002\n", "4" * 20, "４000000000000002", ""]
    expected = {"4000000000000002": "valid", "4000000000000003": "bad_checksum"}
    check(
        cards.get_checksum_status("x"), expected | dict.fromkeys(malformed, "malformed")
    )


def test_ipv4_validation(check):
    invalid = ["256.0.0.1", "01.2.3.4", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", "1.2.3.4:80"]
    expected = {"0.0.0.0": True, "255.249.199.9": True} | dict.fromkeys(invalid, False)
    check(addresses.is_ipv4("x"), expected)


def test_clean_address_normalizes_only_dotted_quads(check):
    expected = {
        " 010.000.100.001:0443": "10.0.100.1",
        "010.0.1:80": "010.0.1:80",
        "a b": "ab",
    }
    check(addresses.clean_address("x"), expected)


def test_strips_only_leading_and_trailing_unicode_whitespace(check):
    padded = "\t\N{NO-BREAK SPACE}a , b\N{IDEOGRAPHIC SPACE}\x85"
    inner_padded = "a" + " " * 200_000 + "b"
    check(
        text.strip_whitespace("x"),
        {padded: "a , b", " \t": "", inner_padded: inner_padded},
    )


def test_utf8_size_counts_bytes(check):
    check(text.utf8_size("x", F.lit("ab")), {"é😀": 8, "": 2, None: 2})


def test_date_functions_use_utc_regardless_of_session_timezone(spark, check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    sunday_night = datetime(2025, 3, 9, 23, 30, tzinfo=UTC)
    expected_dates = {before_epoch: date(1969, 12, 31), sunday_night: date(2025, 3, 9)}
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        check(times.utc_date("x"), expected_dates, "timestamp")
        check(times.utc_hour("x"), dict.fromkeys(expected_dates, 23), "timestamp")
        check(
            times.week_start(times.utc_date("x")),
            {sunday_night: date(2025, 3, 3)},
            "timestamp",
        )
