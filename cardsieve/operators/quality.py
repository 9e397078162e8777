"""Data quality for inputs and outputs: validation, line funnel metrics and reconciliation."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.addresses import is_ipv4
from cardsieve.functions.cards import is_card_number
from cardsieve.functions.text import is_non_empty, is_state_code
from cardsieve.functions.times import is_late
from cardsieve.functions.vendors import STANDARD_RULES, VendorRules, has_vendor
from cardsieve.operators.parsing import split_transaction_lines
from cardsieve.operators.screening import mark_listed
from cardsieve.schemas import ADDRESS, CARD


def get_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each check on the transaction feed, keyed by check name."""
    return {
        "card_missing": ~is_non_empty(CARD),
        "card_malformed": is_non_empty(CARD) & ~is_card_number(CARD),
        "ipv4_missing": ~is_non_empty(ADDRESS),
        "ipv4_malformed": is_non_empty(ADDRESS) & ~is_ipv4(ADDRESS),
        "state_missing": ~is_non_empty("state"),
        "state_malformed": is_non_empty("state") & ~is_state_code("state"),
        "time_missing": F.isnull("txn_time"),
        "time_ahead": F.col("txn_time") > F.col("received_at"),
        "late": is_late("txn_time", "received_at"),
    }


def get_failing_rows(transactions: DataFrame) -> DataFrame:
    """Return each failing row once, with the names of the checks it fails in `failed_checks`."""
    failed_names = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in get_quality_checks().items()),
    )
    failing_rows = transactions.filter(reduce(or_, get_quality_checks().values()))
    return failing_rows.withColumn("failed_checks", F.split(failed_names, ","))


def build_check_report(failing_rows: DataFrame, total_rows: int) -> DataFrame:
    """Return the failure count and rate per check, given the output of `get_failing_rows`."""
    failure_counts = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(F.array_contains("failed_checks", name)).alias("failed_rows"),
        )
        for name in get_quality_checks()
    )
    report = failing_rows.agg(F.array(*failure_counts).alias("checks")).select(
        F.inline("checks")
    )
    return report.withColumn(
        "failed_share", F.try_divide("failed_rows", F.lit(total_rows))
    )


def funnel_by_file(
    lines: DataFrame, watch_list: DataFrame, rules: VendorRules = STANDARD_RULES
) -> DataFrame:
    """Count the malformed, unclassified (no vendor), listed and cleared lines in each file."""
    outcomes = ("malformed", "unclassified", "listed", "cleared")
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(~has_vendor(CARD, rules), "unclassified")
        .when(F.col("listed"), "listed")
        .otherwise("cleared")
    )
    return (
        mark_listed(split_transaction_lines(lines), watch_list)
        .select("file_id", outcome.alias("outcome"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
        )
    )


def reconcile(expected: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each named copy with `expected` as multisets, using null-safe equality.

    Returns one row per copy: `format` (its name), `rows_read`, `missing_rows` and `extra_rows`. All
    DataFrames are counted per distinct row in one shuffle, regardless of the number of copies.
    """
    columns = expected.columns
    tagged_dfs = [
        df.select(*columns, F.lit(source_id).alias("_side"))
        for source_id, df in enumerate([expected, *copies.values()])
    ]
    counts = (
        F.count_if(F.col("_side") == source_id) for source_id in range(len(tagged_dfs))
    )
    unioned = reduce(DataFrame.union, tagged_dfs)
    row_counts = unioned.groupBy(*columns).agg(F.array(*counts).alias("_counts"))

    def sum_positive(count: Column) -> Column:
        return F.coalesce(F.sum(F.greatest(count, F.lit(0))), F.lit(0))

    def build_comparison(source_id: int, name: str) -> Column:
        expected_count = F.col("_counts")[0]
        actual_count = F.col("_counts")[source_id]
        return F.struct(
            F.lit(name).alias("format"),
            sum_positive(actual_count).alias("rows_read"),
            sum_positive(expected_count - actual_count).alias("missing_rows"),
            sum_positive(actual_count - expected_count).alias("extra_rows"),
        )

    comparisons = (build_comparison(i, name) for i, name in enumerate(copies, start=1))
    return row_counts.agg(F.array(*comparisons).alias("copies")).select(
        F.inline("copies")
    )
