"""Build the line-level sales fact table and quarantine lines with unmatched foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from salesvane.functions import labels
from salesvane.functions.dates import calendar_year
from salesvane.plans.relations import join_lines, join_orders_salted, with_territory
from salesvane.sources import folders
from salesvane.sources.schemas import (
    ID_TYPE,
    MONEY_TYPE,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    build_table_schema,
)
from salesvane.sources.tables import SalesTables

FACT_SCHEMA = build_table_schema(
    order_id=ID_TYPE,
    product_id=ID_TYPE,
    line_total=MONEY_TYPE,
    customer_id=ID_TYPE,
    customer_type=TEXT_TYPE,
    territory_id=ID_TYPE,
    territory=TEXT_TYPE,
    order_date=TIMESTAMP_TYPE,
    order_year=ID_TYPE,
    subcategory_id=ID_TYPE,
    category_id=ID_TYPE,
    category_name=TEXT_TYPE,
    missing=TEXT_TYPE,
)

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def enrich_order_lines(tables: SalesTables) -> DataFrame:
    """Left join lines to orders and dimensions. ``missing`` names the first unmatched entity."""
    customers = tables.customers.withColumn("customer_type", labels.customer_type())
    orders = _add_match_flag(
        join_orders_salted(tables.sales_orders, tables, customers, "left"), "has_order"
    )
    products = _add_match_flag(tables.products, "has_product")
    # Join the lookup tables last to keep their wide text columns out of the large joins.
    lines = (
        tables.order_lines.transform(join_lines, tables, products, "product_id", "left")
        .transform(join_lines, tables, orders, "order_id", "left")
        .transform(with_territory, tables, "left")
        .join(
            _add_match_flag(tables.subcategories, "has_subcategory"),
            "subcategory_id",
            "left",
        )
        .join(_add_match_flag(tables.categories, "has_category"), "category_id", "left")
    )
    match_columns = {
        "order": "has_order",
        "customer": "customer_type",
        "territory": "territory",
        "product": "has_product",
        "subcategory": "has_subcategory",
        "category": "has_category",
    }
    missing = coalesce(
        *(when(isnull(column), entity) for entity, column in match_columns.items())
    )
    enriched = lines.withColumns(
        {"order_year": calendar_year("order_date"), "missing": missing}
    )
    return enriched.select(*FACT_SCHEMA.names)


def _add_match_flag(df: DataFrame, flag_col: str) -> DataFrame:
    return df.withColumn(flag_col, lit(True))


def build_sales_fact(tables: SalesTables, output_path: str) -> None:
    """Publish the sales fact table and its quarantine together, replacing any previous build.

    Rows go to the ``outcome=accepted`` and ``outcome=quarantined`` partitions, each subpartitioned
    by order year. A single write produces both, so the joins run once and the two stay consistent.
    Any Parquet reader of ``output_path`` sees only the latest build.
    """
    tables.check()
    outcome = when(isnull("missing"), ACCEPTED).otherwise(QUARANTINED)
    lines = enrich_order_lines(tables).withColumn("outcome", outcome)
    with folders.republish(tables.spark, output_path) as temp_path:
        lines.write.partitionBy("outcome", "order_year").parquet(temp_path)


def read_sales_fact(
    spark: SparkSession, path: str, outcome: str | None = ACCEPTED
) -> DataFrame:
    """Read the latest build's lines with the given ``outcome``, or all lines if it is ``None``."""
    schema = build_table_schema(
        **{field.name: field.dataType for field in FACT_SCHEMA}, outcome=TEXT_TYPE
    )
    lines = spark.read.schema(schema).parquet(path)
    if outcome is not None:
        lines = lines.filter(col("outcome") == outcome)
    return lines.select(*FACT_SCHEMA.names)
