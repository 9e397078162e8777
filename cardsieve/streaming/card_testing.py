"""Detect card testing: one address that tries many distinct cards in a short time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import is_non_empty
from cardsieve.functions.times import (
    MINUTE,
    get_dates_within_span,
    to_micros,
    time_bucket_index,
    utc_date,
)
from cardsieve.operators.prefilter import selective_join
from cardsieve.schemas import ADDRESS, CARD, PAIR, text_schema
from cardsieve.sizes import fits_broadcast
from cardsieve.sources.pruning import find_covering_ranges, overlaps
from cardsieve.sources.stored_tables import DailyTable, KeyedTable
from cardsieve.streaming.base import FileFeed, StreamingJob

_WINDOW_KEY = (ADDRESS, "window_start")


class CardTestingBursts(StreamingJob):
    """Tracks the sliding windows in which an address used at least `min_cards` distinct cards.

    Windows overlap by half. Counts are exact and late data is never dropped, so the cards seen in
    every window must be retained indefinitely. Instead of streaming state, they are stored in a
    table partitioned by date and sorted by time, and each batch reads only the time ranges of the
    windows it affects.
    """

    def __init__(
        self,
        transactions: FileFeed,
        folder: str,
        min_cards: int = 5,
        window: timedelta = 10 * MINUTE,
    ):
        super().__init__(transactions.spark, folder)
        self._transactions = transactions
        self._min_cards = min_cards
        self._window = window
        self._slide = window / 2
        event_schema = f"{text_schema(*PAIR)}, slot bigint, day date"
        burst_schema = f"{ADDRESS} string, window_start timestamp, cards bigint"
        self._sightings = DailyTable(
            self.spark, f"{folder}/sightings", event_schema, "day", sorted_by="slot"
        )
        # Keep the highest count, as windows at the edge of the scanned range have partial counts.
        self._bursts = KeyedTable(
            self.spark,
            f"{folder}/bursts",
            burst_schema,
            _WINDOW_KEY,
            precedence=["cards"],
        )

    def stream(self) -> DataFrame:
        is_valid = is_non_empty(CARD) & is_non_empty(ADDRESS) & F.isnotnull("txn_time")
        bucket = time_bucket_index("txn_time", self._slide)
        day = utc_date("txn_time")
        valid_df = self._transactions.stream().filter(is_valid)
        return valid_df.select(*PAIR, bucket.alias("slot"), day.alias("day"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._sightings.append(batch.distinct(), batch_id)
        new_events = self._sightings.read_last_written()
        days = self._sightings.last_written_days()
        days = get_dates_within_span(days, self._window) | get_dates_within_span(
            days, -self._window
        )
        bucket_ranges = [
            (first - 1, last + 1)
            for first, last in find_covering_ranges(new_events, F.col("slot"))
        ]
        windowed = self._in_windows(
            self._sightings.read_days(days).filter(overlaps(bucket_ranges, "slot"))
        )
        counts = (
            selective_join(
                windowed,
                self._windows_to_recount(new_events, windowed),
                _WINDOW_KEY,
                "semi",
            )
            .groupBy(*_WINDOW_KEY)
            .agg(F.count_distinct(CARD).alias("cards"))
        )
        self._bursts.upsert(counts.filter(F.col("cards") >= self._min_cards), batch_id)

    def read(self) -> DataFrame:
        return self._bursts.read()

    def _windows_to_recount(
        self, new_events: DataFrame, windowed: DataFrame
    ) -> DataFrame:
        """Return the windows whose distinct card counts need recomputing.

        For a batch small enough to broadcast, these are the windows it affects. Otherwise, they are
        all windows in `windowed` with at least `min_cards` events.
        """
        if fits_broadcast(new_events):
            return self._in_windows(new_events).select(*_WINDOW_KEY).distinct()
        return (
            windowed.groupBy(*_WINDOW_KEY)
            .count()
            .filter(F.col("count") >= self._min_cards)
        )

    def _in_windows(self, events: DataFrame) -> DataFrame:
        """Explode each event into the two sliding windows that contain its time bucket."""
        bucket = F.col("slot")
        slide_micros = to_micros(self._slide)
        starts = F.array(
            *(
                F.timestamp_micros(index * slide_micros)
                for index in (bucket - 1, bucket)
            )
        )
        return events.select(*PAIR, F.explode(starts).alias("window_start"))
