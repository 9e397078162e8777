"""Keep the stored watch list up to date from a stream of change events."""

from pyspark.sql import DataFrame

from cardsieve.plans.watch_list_store import ChangingWatchList
from cardsieve.streaming.base import FileFeed, StreamingJob

COMPACTION_INTERVAL_BATCHES = 12


class WatchListUpserts(StreamingJob):
    """Upserts each micro-batch into the watch list table and writes invalid changes to `quarantine`.

    The table is initialized from `watch_list` when it is first created. Changes may be late,
    duplicated or out of order.
    """

    def __init__(self, changes: FileFeed, watch_list: DataFrame, folder: str):
        super().__init__(changes.spark, folder)
        self._changes = changes
        self.table = ChangingWatchList(
            self.spark, f"{folder}/watch_list", COMPACTION_INTERVAL_BATCHES
        )
        self.table.start_from(watch_list)

    def stream(self) -> DataFrame:
        return self._changes.stream()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, self._batch_path("quarantine", batch_id), batch_id)

    def read(self) -> DataFrame:
        return self.table.all_pairs()
