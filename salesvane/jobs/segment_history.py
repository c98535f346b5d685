"""Type 2 slowly changing dimension (SCD) tracking each account's value segment."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Window
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lag, lead, lit

from salesvane.functions.labels import LAPSE_MONTHS
from salesvane.plans.customers import ACCOUNT_KEYS
from salesvane.plans.segments import build_segment_snapshots
from salesvane.sources.keyed_table import KeyedTable
from salesvane.sources.tables import SalesTables

SEGMENT_HISTORY_SCHEMA = "customer_id long, territory string, valid_from date, valid_to date, customer_segment string"


def _cutoff_to_version(cutoff: date) -> int:
    return int(f"{cutoff:%Y%m%d}")


def update_segment_history(
    tables: SalesTables,
    output_path: str,
    cutoffs: Iterable[date],
    lapse_months: int = LAPSE_MONTHS,
) -> KeyedTable:
    """Extend the history at ``output_path`` to the given cutoff dates and return it.

    Each row is the validity interval of one segment. When the segment changes, the current row is
    closed and a new one is inserted; other rows are not rewritten. Multiple new cutoffs, as in a
    backfill, are handled in one pass, and already processed cutoffs are skipped. History can only be
    extended forward, so a new cutoff earlier than the last processed one raises ``ValueError``.
    """
    table = KeyedTable(
        tables.spark, output_path, SEGMENT_HISTORY_SCHEMA, [*ACCOUNT_KEYS, "valid_from"]
    )
    processed_cutoffs = set(map(date.fromisoformat, table.note().split()))
    pending_cutoffs = sorted(set(cutoffs) - processed_cutoffs)
    if not pending_cutoffs:
        return table
    if _cutoff_to_version(pending_cutoffs[0]) <= (table.version() or 0):
        raise ValueError(
            f"{output_path} is already past {pending_cutoffs[0]}; rebuild it in a new folder"
        )

    current_rows = table.read().filter(isnull("valid_to")).drop("valid_to")
    snapshots = build_segment_snapshots(
        tables, pending_cutoffs, lapse_months
    ).withColumnRenamed("cut_off", "valid_from")
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("valid_from")
    intervals = (
        current_rows.union(snapshots.select(*current_rows.columns))
        .withColumn("segment_before", lag("customer_segment").over(account_window))
        .filter(~equal_null("customer_segment", "segment_before"))
        .withColumn("valid_to", lead("valid_from").over(account_window))
    )
    is_new = col("valid_from") >= lit(min(pending_cutoffs))
    all_cutoffs = " ".join(map(str, sorted(processed_cutoffs) + pending_cutoffs))
    updates = intervals.filter(is_new | isnotnull("valid_to"))
    table.upsert(updates, _cutoff_to_version(max(pending_cutoffs)), all_cutoffs)
    return table
