"""Base class for streaming jobs: reads source tables as streams and runs checkpointed queries.

Orders can arrive over a year late and must still be counted, so no job sets a watermark. A job
that starts with an aggregation keeps it in Spark's state store. A job that must first join a large
table keeps no state there: it joins per micro-batch, where adaptive query execution can split
skewed join keys, and reads its previous totals from its output table.

In both cases, batch ``n`` writes version ``n`` of each table and reads only earlier versions. This
makes writes idempotent: a batch replayed after a restart computes the same rows and skips what it
had already written.
"""

from abc import ABC, abstractmethod
from contextlib import nullcontext
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesvane.sources.footers import validate_file_schemas
from salesvane.sources.key_ranges import build_key_range_filter
from salesvane.sources.keyed_table import KeyedTable
from salesvane.sources.staging import cached
from salesvane.sources.tables import SalesTables, read_table_stream, list_table_files

DEFAULT_FILES_PER_BATCH = 2_000


class StreamJob(ABC):
    """Incrementally update ``table`` as files are added to the tables in ``source``.

    The table and the checkpoint are both stored under ``output``. ``files_per_batch`` limits the
    size of a micro-batch.
    """

    columns: str
    key: list[str]

    # Stateful jobs must cache their batches: even an already written batch has to be fully
    # computed, or its state is not committed. Other jobs benefit only if they reuse a batch often.
    cache_batches = True

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ):
        self.spark = spark
        self.source = source
        self.output = output
        self.files_per_batch = files_per_batch
        self.table = KeyedTable(spark, f"{output}/table", self.columns, self.key)
        self._checked_files: dict[str, set[str]] = {}

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``write``."""

    @abstractmethod
    def write(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the output tables."""

    def result(self) -> DataFrame:
        """Return the job's output for the data processed so far."""
        return self.table.read()

    def stream(self, table_name: str) -> DataFrame:
        """Read a source table as a stream. File schemas are validated before a batch is written."""
        self._checked_files[table_name] = list_table_files(
            self.spark, self.source, table_name
        )
        return read_table_stream(
            self.spark, self.source, table_name, self.files_per_batch
        )

    def static_tables(self) -> SalesTables:
        """Return a current snapshot of the source tables."""
        return SalesTables.from_folder(self.spark, self.source)

    def tables_touched_by(self, batch: DataFrame, **key_columns: str) -> SalesTables:
        """Return the static tables, with each named table pruned to the batch's key ranges."""
        tables = self.static_tables()
        pruned = {
            name: getattr(tables, name).filter(build_key_range_filter(batch, k))
            for name, k in key_columns.items()
        }
        return tables.replacing(**pruned)

    def _check_new_files(self) -> None:
        for table_name, checked_files in self._checked_files.items():
            current_files = list_table_files(self.spark, self.source, table_name)
            validate_file_schemas(
                self.spark, table_name, sorted(current_files - checked_files)
            )
            self._checked_files[table_name] = current_files

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as ``"1 minute"``.

        Without an interval, the query processes all available files and then stops.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self._check_new_files()
            with cached(batch) if self.cache_batches else nullcontext():
                self.write(batch, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.updates()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> Self:
        """Process every file that has arrived since the last run, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self
