"""Materialized orders table, kept up to date from the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from salesvane.plans import changes as feed
from salesvane.sources.keyed_table import KeyedTable
from salesvane.sources.schemas import SCHEMAS
from salesvane.sources.staging import stage

ORDER_STATE_SCHEMA = (
    "order_id long, last_change_id long, deleted boolean, "
    "customer_id long, territory_id long, order_date timestamp_ntz, total_due decimal(19,4)"
)


def get_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of invalid changes, one row per change with the error in ``fault``."""
    schema = f"{SCHEMAS['order_changes'].toDDL()}, fault string"
    return KeyedTable(spark, f"{folder}/quarantine", schema, ["change_id"])


class OrderLedger:
    """The current state of each order, with the id of the last change applied to it.

    Deleted orders are kept as soft-deleted rows. This lets late-arriving older changes be detected
    so they cannot restore a deleted order, regardless of how the feed is split into batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/orders", ORDER_STATE_SCHEMA, ["order_id"]
        )
        self.quarantine = get_quarantine_table(spark, folder)

    def load(self, orders: DataFrame) -> None:
        """Initialize the ledger from a snapshot of the orders. No-op if already initialized."""
        initial_state = {
            "last_change_id": lit(None).cast("long"),
            "deleted": lit(False),
        }
        self.table.create(orders.withColumns(initial_state))

    def version(self) -> int:
        """Return the number of change batches applied so far."""
        version = self.table.version()
        if version is None:
            raise RuntimeError("the ledger is empty; load the orders first")
        return version

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, upserting only orders with a change newer than the stored one."""
        next_version = self.version() + 1
        invalid_changes = (
            feed.add_validation_error(changes).filter(isnotnull("fault")).distinct()
        )
        self.quarantine.upsert(
            invalid_changes.join(self.quarantine.read(), "change_id", "left_anti"),
            (self.quarantine.version() or 0) + 1,
        )
        latest_states = stage(feed.get_latest_order_states(changes))
        stored_states = self.table.read(
            matching=latest_states.select("order_id")
        ).select(
            col("order_id").alias("stored_order"),
            col("last_change_id").alias("stored_change"),
        )
        is_stale = (col("order_id") == col("stored_order")) & (
            col("last_change_id") <= col("stored_change")
        )
        self.table.upsert(
            latest_states.join(stored_states, is_stale, "left_anti"), next_version
        )

    def orders(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted orders as of ``version``, defaulting to the latest."""
        return _exclude_deleted_orders(self.table.read(version))

    def moves(self, start_version: int, end_version: int) -> DataFrame:
        """Return pre-images (``sign`` -1) and post-images (+1) of orders changed between versions."""
        changed = self.table.changes(after=start_version, through=end_version)
        pre_images = _exclude_deleted_orders(
            self.table.read(start_version, matching=changed.select("order_id"))
        )
        post_images = _exclude_deleted_orders(changed)
        return pre_images.withColumn("sign", lit(-1)).union(
            post_images.withColumn("sign", lit(1))
        )


def _exclude_deleted_orders(order_states: DataFrame) -> DataFrame:
    return order_states.filter(~col("deleted")).select(
        "order_id", *feed.ORDER_FIELDS, "last_change_id"
    )
