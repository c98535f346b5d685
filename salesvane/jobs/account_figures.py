"""Materialized account metrics, updated incrementally from the order ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from salesvane.jobs.order_ledger import OrderLedger
from salesvane.plans.customers import (
    ACCOUNT_KEYS,
    order_metric_aggs,
    aggregate_by_account,
)
from salesvane.plans.relations import join_orders_salted, with_territory
from salesvane.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

ACCOUNT_FIGURES_SCHEMA = (
    "customer_id long, territory string, order_count long, total_revenue decimal(38,4), "
    "first_order_date timestamp_ntz, last_order_date timestamp_ntz"
)


def refresh_account_figures(
    tables: SalesTables, ledger: OrderLedger, output_path: str
) -> KeyedTable:
    """Refresh the table at ``output_path`` to the ledger's version and return it.

    The first run does a full load. Later runs upsert only the accounts that a changed order belonged
    to before or after the change. These are recomputed from their orders, because first and last
    order dates cannot be updated from deltas. The table version tracks the ledger version, so a
    missed run is caught up by the next one.
    """

    def compute_metrics(orders: DataFrame) -> DataFrame:
        return aggregate_by_account(
            tables.replacing(sales_orders=orders), *order_metric_aggs()
        )

    table = KeyedTable(tables.spark, output_path, ACCOUNT_FIGURES_SCHEMA, ACCOUNT_KEYS)
    current_version = table.version()
    target_version = ledger.version()
    if current_version is None:
        table.create(compute_metrics(ledger.orders(target_version)), target_version)
    elif current_version < target_version:
        order_deltas = with_territory(
            ledger.moves(current_version, target_version), tables
        )
        affected_accounts = stage(order_deltas.select(*ACCOUNT_KEYS).distinct())
        recomputed = compute_metrics(
            join_orders_salted(
                ledger.orders(target_version), tables, affected_accounts, "left_semi"
            )
        )
        updates = affected_accounts.join(recomputed, ACCOUNT_KEYS, "left")
        table.upsert(
            updates.withColumn(TOMBSTONE_COLUMN, isnull("order_count")), target_version
        )
    return table
