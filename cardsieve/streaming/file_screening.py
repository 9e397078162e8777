"""Screen raw transaction files as they land."""

from pyspark.sql import DataFrame

from cardsieve import schemas
from cardsieve.functions.vendors import STANDARD_RULES, VendorRules
from cardsieve.operators import privacy, screening, sifting
from cardsieve.operators.prefilter import Lookup
from cardsieve.sources import exports
from cardsieve.sources.files import Folder
from cardsieve.sources.scratch import materialize
from cardsieve.sources.stored_tables import empty_frame
from cardsieve.sources.text_files import with_file_id
from cardsieve.streaming.base import FileFeed, StreamingJob


class FileScreening(StreamingJob):
    """Appends flagged rows to `export` and malformed lines to `quarantine`.

    A masked card number column is added to the exported rows.
    """

    def __init__(
        self,
        files: FileFeed,
        watch_list: DataFrame,
        folder: str,
        rules: VendorRules = STANDARD_RULES,
    ):
        super().__init__(files.spark, folder)
        entries = sifting.entries_with_vendor(watch_list, rules)
        self._files = files
        self._entries = Lookup.prepared(entries, schemas.PAIR)
        self._rules = rules

    def stream(self) -> DataFrame:
        return with_file_id(self._files.stream())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        screened = materialize(
            sifting.screen_lines_with_lookup(batch, self._entries, self._rules),
            "sifted",
        )
        exports.write_parquet(
            sifting.get_malformed_lines(screened),
            self._batch_path("quarantine", batch_id),
        )
        export_df = privacy.add_mask(
            screening.expand_matches(sifting.get_matches(screened))
        )
        exports.write_json_lines(export_df, self._batch_path("export", batch_id))

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.folder).find("export"):
            return empty_frame(self.spark, schemas.EXPORT_SCHEMA)
        export_df = exports.read_json_lines(
            self.spark, f"{self.folder}/export", schemas.EXPORT_SCHEMA
        )
        return export_df.select(*schemas.EXPORT_FIELDS)
