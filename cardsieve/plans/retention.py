"""A payment feed archive that redacts card numbers and addresses past the retention cutoff."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.cards import mask_card
from cardsieve.functions.times import utc_date
from cardsieve.operators import screening
from cardsieve.schemas import ADDRESS, CARD
from cardsieve.sources import exports
from cardsieve.sources.files import Journal
from cardsieve.sources.scratch import dropping_working_tables
from cardsieve.sources.stored_tables import distinct_days

_DAY = "received_on"
_SCHEMA = f"{schemas.CARD_TRANSACTIONS_SCHEMA}, outcome string, {_DAY} date"


class Archive:
    """Deliveries stored under `folder/rows`, partitioned by UTC arrival date.

    Unlike a stored table, it keeps no superseded files, since they would contain the erased data.
    A purge stages the new partitions in `folder/_purged`, records their dates in a journal, and
    only then overwrites the originals. The next read or purge completes an interrupted overwrite.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rows = f"{folder}/rows"
        self._purged = f"{folder}/_purged"
        self._journal = Journal(spark, f"{folder}/_journal")

    def start_from(self, transactions: DataFrame) -> None:
        """Initialize the archive with unmasked transactions, unless it already exists."""
        if self._journal.latest() is None:
            extra_cols = {"outcome": F.lit("current"), _DAY: utc_date("received_at")}
            exports.write_partitioned_parquet(
                transactions.withColumns(extra_cols), _DAY, self._rows
            )
            self._journal.add({"days": []})

    def read(self) -> DataFrame:
        """Return every delivery with its `outcome`: 'current', 'held' or 'erased'."""
        self._complete_purge()
        return self._read(self._rows).drop(_DAY)

    @dropping_working_tables()
    def purge(self, cutoff: Column, watch_list: DataFrame) -> None:
        """Mask the card and null out the address of unlisted rows received before `cutoff`.

        A listed row is held as evidence for as long as its pair stays listed. Only partitions in
        which at least one row's outcome changes are rewritten.
        """
        self._complete_purge()
        df = self._read(self._rows)
        outcome = F.col("outcome")
        is_due = (F.col("received_at") < cutoff) & (outcome != "erased")
        new_outcome = (
            F.when(~is_due, outcome).when(F.col("listed"), "held").otherwise("erased")
        )
        candidates = screening.mark_listed(df.filter(is_due), watch_list)
        if not (
            days := distinct_days(
                candidates.filter(new_outcome != outcome), F.col(_DAY)
            )
        ):
            return

        affected = screening.mark_listed(df.filter(F.col(_DAY).isin(days)), watch_list)
        redactions = {
            CARD: F.when(outcome == "erased", mask_card(CARD)).otherwise(F.col(CARD)),
            ADDRESS: F.when(outcome != "erased", F.col(ADDRESS)),
        }
        purged = (
            affected.withColumn("outcome", new_outcome)
            .withColumns(redactions)
            .drop("listed")
        )
        exports.write_partitioned_parquet(purged, _DAY, self._purged)
        self._journal.add({"days": sorted(map(date.isoformat, days))})
        self._complete_purge()

    def _complete_purge(self) -> None:
        if days := self._journal.latest()["days"]:
            staged = self._read(self._purged)
            for day in days:
                partition = staged.filter(F.col(_DAY) == date.fromisoformat(day)).drop(
                    _DAY
                )
                exports.write_parquet(partition, f"{self._rows}/{_DAY}={day}")
            self._journal.add({"days": []})

    def _read(self, path: str) -> DataFrame:
        return exports.read_parquet(self._spark, path, _SCHEMA)
