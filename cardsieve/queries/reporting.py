"""Reports on screening results."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.times import utc_date
from cardsieve.operators import reports, screening
from cardsieve.plans.nightly_close import NightlyClose
from cardsieve.sources import exports
from cardsieve.sources.scratch import scratch_path
from cardsieve.sources.stored_tables import distinct_days
from cardsieve.sources.tables import Tables


def flagged_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged transactions."""
    return reports.flagged_total(_load_match_counts(spark, data_dir))


def flagged_by_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write flagged transaction counts per state to a single CSV file."""
    return _write_report(_count_flagged_by("state", spark, data_dir), output)


def flagged_by_vendor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write flagged transaction counts per card vendor to a single CSV file."""
    return _write_report(_count_flagged_by("vendor", spark, data_dir), output)


def flag_rates_by_state_and_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watch list match rate per state and vendor, with subtotals."""
    tables = Tables(spark, data_dir)
    return reports.listed_rates(
        screening.sanitize(tables.transactions), tables.watch_list
    )


def daily_flag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's daily match rate with the preceding week to detect fraud spikes."""
    tables = Tables(spark, data_dir)
    return reports.daily_trend(
        screening.sanitize(tables.transactions), tables.watch_list
    )


def watch_list_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hit counts and times for each watch-listed pair, including pairs with no hits."""
    tables = Tables(spark, data_dir)
    return reports.hits_per_pair(tables.transactions, tables.watch_list)


def partial_match_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partial matches per state, where the card or IP is watch-listed but the pair is not."""
    tables = Tables(spark, data_dir)
    return reports.match_tiers(tables.transactions, tables.watch_list)


def top_listed_cards_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards per state by number of transactions matching the watch list."""
    tables = Tables(spark, data_dir)
    return reports.top_listed_cards(tables.transactions, tables.watch_list)


def subnet_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and watch list match rate per /24 subnet to identify high-risk subnets."""
    tables = Tables(spark, data_dir)
    return reports.subnet_risk(tables.transactions, tables.watch_list)


def nightly_report_close(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Finalize counts for each arrival date, posting adjustments to previously published days."""
    tables = Tables(spark, data_dir)
    job = NightlyClose(spark, output or scratch_path(spark, "closes"))
    days = sorted(distinct_days(tables.transactions, utc_date("received_at")))
    for num_days in sorted({len(days) * run // runs for run in range(runs + 1)} - {0}):
        job.close_through(days[num_days - 1], tables.transactions, tables.watch_list)
    return job.ledger()


def _count_flagged_by(group: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_by(_load_match_counts(spark, data_dir, group), group)


def _load_match_counts(spark: SparkSession, data_dir: str, *groups: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    sanitized_df = screening.sanitize(tables.transactions)
    return screening.count_matches(sanitized_df, tables.watch_list, *groups)


def _write_report(report_df: DataFrame, output: str | None) -> DataFrame:
    path = output or scratch_path(report_df.sparkSession, "report")
    exports.write_csv_report(report_df, path)
    return exports.read_csv(report_df.sparkSession, path, report_df.schema)
