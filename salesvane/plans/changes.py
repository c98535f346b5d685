"""Validation and deduplication of the order change data capture (CDC) feed.

Each change holds the full after-image of an order. Changes can be duplicated or arrive out of
order, so only the source log position matters: per order, the valid change with the highest id
is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct, when

from salesvane.sources.schemas import SCHEMAS

ORDER_FIELDS = ["customer_id", "territory_id", "order_date", "total_due"]

# Fields that must be non-null in an insert or update. The territory is optional.
_REQUIRED_FIELDS = ["customer_id", "order_date", "total_due"]


def add_validation_error(changes: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the validation error, or null if the change is valid."""
    change_type = col("change_type")
    missing_field_errors = (
        when(isnull(field), f"missing {field}") for field in _REQUIRED_FIELDS
    )
    validation_error = (
        when(change_type.isin("insert", "update"), coalesce(*missing_field_errors))
        .when(change_type == "delete", None)
        .otherwise("unknown change_type")
    )
    return changes.withColumn("fault", validation_error)


def latest_change_agg() -> Column:
    """Return an aggregate that selects the change with the highest id as the struct ``latest``."""
    return max_by(struct(*SCHEMAS["order_changes"].names, "fault"), "change_id").alias(
        "latest"
    )


def latest_state_columns() -> list[Column]:
    """Return the order state columns from ``latest``. Deletes keep only their change id."""
    is_deleted = col("latest.change_type") == "delete"
    return [
        col("latest.change_id").alias("last_change_id"),
        is_deleted.alias("deleted"),
        *(
            when(~is_deleted, col(f"latest.{field}")).alias(field)
            for field in ORDER_FIELDS
        ),
    ]


def get_latest_order_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each order that has at least one valid change."""
    valid_changes = add_validation_error(changes).filter(isnull("fault"))
    return (
        valid_changes.groupBy("order_id")
        .agg(latest_change_agg())
        .select("order_id", *latest_state_columns())
    )
