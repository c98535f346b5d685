"""Validate the source tables, flagging rows that reports would silently drop or give a null ratio."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from salesvane.functions.numbers import null_to_zero
from salesvane.sources import folders
from salesvane.sources.schemas import SALES_TABLES, SCHEMAS
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

# Maps each primary key column to its table. Order lines have no primary key.
PRIMARY_KEY_TABLES = {
    SCHEMAS[table].names[0]: table for table in SALES_TABLES if table != "order_lines"
}

# The territory columns that reports divide by.
DIVISOR_COLUMNS = ("sales_last_year", "cost_ytd")

_RULE_COLUMNS = ["table_name", "column_name", "rule"]
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class ValidationCheck(NamedTuple):
    """A column rule. A row fails if it matches ``condition`` or its value is in ``bad_values``."""

    table: str
    column: str
    rule: str
    condition: Column | None = None
    bad_values: DataFrame | None = None


def build_checks(tables: SalesTables) -> Iterator[ValidationCheck]:
    """Yield the checks for all seven tables. Checks are independent, so a row may fail several."""

    def non_null_values(table: str, column: str) -> DataFrame:
        return getattr(tables, table).select(column).filter(isnotnull(column))

    for table in SALES_TABLES:
        for column in (
            name for name in SCHEMAS[table].names if name in PRIMARY_KEY_TABLES
        ):
            keys = non_null_values(table, column)
            if PRIMARY_KEY_TABLES[column] == table:
                duplicate_keys = keys.groupBy(column).count().filter(col("count") > 1)
                yield ValidationCheck(
                    table, column, "duplicate_key", isnull(column), duplicate_keys
                )
            else:
                orphan_keys = keys.distinct().join(
                    non_null_values(PRIMARY_KEY_TABLES[column], column),
                    column,
                    "left_anti",
                )
                yield ValidationCheck(table, column, "null_reference", isnull(column))
                yield ValidationCheck(
                    table, column, "unknown_reference", bad_values=orphan_keys
                )
    orders_with_lines = non_null_values("order_lines", "order_id").distinct()
    orders_without_lines = non_null_values("sales_orders", "order_id").join(
        orders_with_lines, "order_id", "left_anti"
    )
    yield ValidationCheck(
        "sales_orders", "order_id", "no_lines", bad_values=orders_without_lines
    )
    for column in DIVISOR_COLUMNS:
        yield ValidationCheck("territories", column, "zero_divisor", col(column) == 0)


def _check_label_columns(check: ValidationCheck) -> list[Column]:
    return [lit(label).alias(name) for name, label in zip(_RULE_COLUMNS, check)]


def _find_violations(
    tables: SalesTables, checks: Sequence[ValidationCheck]
) -> Iterator[DataFrame]:
    """Yield the rows that fail each check.

    Only distinct key values are shuffled to find the invalid ones. There are normally few, so Spark
    broadcasts them once they are staged, and the source rows are filtered without a shuffle.
    """
    bad_value_dfs = (
        check.bad_values.select(
            lit(check_index).alias("check"), col(check.column).alias("bad")
        )
        for check_index, check in enumerate(checks)
        if check.bad_values is not None
    )
    bad_values = stage(reduce(DataFrame.union, bad_value_dfs).hint("rebalance"))
    for check_index, check in enumerate(checks):
        source_df = getattr(tables, check.table)
        value = col(check.column)
        row_json = to_json(struct(*source_df.columns), _JSON_OPTIONS)
        output_columns = [
            *_check_label_columns(check),
            value.cast("string").alias("value"),
            row_json.alias("row"),
        ]
        if check.condition is not None:
            yield source_df.filter(check.condition).select(*output_columns)
        if check.bad_values is not None:
            check_bad_values = bad_values.filter(col("check") == check_index)
            yield source_df.join(
                check_bad_values, value == col("bad"), "left_semi"
            ).select(*output_columns)


def validate_sources(tables: SalesTables, output_path: str) -> DataFrame:
    """Write failing rows as a new version of ``output_path`` and return violation counts per check.

    All rows with a duplicate key are written, but the first per key is not counted as a violation.
    """
    tables.check()
    checks = list(build_checks(tables))

    def summarize_table_checks(table: str) -> DataFrame:
        rules = (
            struct(*_check_label_columns(check))
            for check in checks
            if check.table == table
        )
        row_count_df = getattr(tables, table).agg(count("*").alias("rows_checked"))
        return row_count_df.select(inline(array(*rules)), "rows_checked")

    violations = reduce(DataFrame.union, _find_violations(tables, checks))
    with folders.publish_version(tables.spark, output_path) as staging_path:
        violations.hint("rebalance").write.parquet(staging_path)

    duplicate_key_count = count_distinct(
        when(col("rule") == "duplicate_key", col("value"))
    )
    violation_counts = (
        read_violations(tables.spark, output_path)
        .groupBy(*_RULE_COLUMNS)
        .agg((count("*") - duplicate_key_count).alias("violations"))
    )
    return (
        reduce(DataFrame.union, map(summarize_table_checks, SALES_TABLES))
        .join(violation_counts, _RULE_COLUMNS, "left")
        .withColumn("violations", null_to_zero("violations"))
    )


def read_violations(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest run's violations: the check, the invalid ``value`` and its ``row`` as JSON."""
    return spark.read.parquet(folders.get_latest_version_path(spark, output_path))
