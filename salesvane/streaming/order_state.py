"""Maintain the latest state of every order in the change feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, struct

from salesvane.jobs.order_ledger import ORDER_STATE_SCHEMA, get_quarantine_table
from salesvane.plans import changes as feed
from salesvane.sources.keyed_table import KeyedTable
from salesvane.sources.staging import cached
from salesvane.streaming.job import StreamJob


class OrderStateStream(StreamJob):
    """Maintain one row per changed order, including deleted ones, with its count of valid changes.

    A change can be redelivered at any time, so processed change IDs are persisted in a table.
    Duplicates within a batch are dropped map-side, before any shuffle.
    """

    columns = f"{ORDER_STATE_SCHEMA}, change_count long"
    key = ["order_id"]
    cache_batches = False

    @cached_property
    def quarantine(self) -> KeyedTable:
        """Table of deduplicated invalid changes and their validation errors."""
        return get_quarantine_table(self.spark, self.output)

    @cached_property
    def seen(self) -> KeyedTable:
        """State table of all delivered change IDs, used for deduplication."""
        return KeyedTable(
            self.spark, f"{self.output}/seen", "change_id long", ["change_id"]
        )

    def updates(self) -> DataFrame:
        return self.stream("order_changes")

    def write(self, batch: DataFrame, version: int) -> None:
        seen_ids = self.seen.read(
            version - 1, matching=batch.select("change_id").distinct()
        )
        new_changes = batch.distinct().join(seen_ids, "change_id", "left_anti")
        with cached(feed.add_validation_error(new_changes)) as validated:
            self.seen.upsert(validated, version)
            self.quarantine.upsert(validated.filter(isnotnull("fault")), version)
            self._apply(validated.filter(isnull("fault")), version)

    def _apply(self, changes: DataFrame, version: int) -> None:
        """Upsert each changed order with the more recent of its stored and incoming states."""
        incoming = (
            changes.groupBy("order_id")
            .agg(feed.latest_change_agg(), count("*").alias("change_count"))
            .select("order_id", *feed.latest_state_columns(), "change_count")
        )
        stored = self.table.read(version - 1, matching=incoming.select("order_id"))
        state = struct("last_change_id", "deleted", *feed.ORDER_FIELDS)
        merged = (
            stored.unionByName(incoming)
            .groupBy("order_id")
            .agg(
                F.max(state).alias("state"), F.sum("change_count").alias("change_count")
            )
        )
        self.table.upsert(merged.select("order_id", "state.*", "change_count"), version)
