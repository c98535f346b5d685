"""Queries on the distribution of order and line values."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.functions import labels
from salesvane.plans import order_values
from salesvane.queries.shared_sql import SOLD_LINES_CTE, label_lookup_expr
from salesvane.sources.tables import SalesTables


def order_value_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each order its exact value quartile, overall and within its territory."""
    return order_values.assign_order_value_quartiles(
        SalesTables.from_folder(spark, folder)
    )


ORDER_VALUE_QUARTILES_SQL = f"""
SELECT order_id, territory_id, total_due, ntile(4) OVER (ORDER BY total_due, order_id) AS quartile,
       {label_lookup_expr("quartile", labels.QUARTILE_LABELS)} AS quartile_label,
       if(territory_id IS NULL, NULL,
          ntile(4) OVER (PARTITION BY territory_id ORDER BY total_due, order_id))
           AS territory_quartile
FROM sales_orders"""


def line_total_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 25th and 75th percentiles of line totals, per category and overall."""
    return order_values.compute_line_total_percentiles(
        SalesTables.from_folder(spark, folder)
    )


LINE_TOTAL_PERCENTILES_SQL = f"""
WITH {SOLD_LINES_CTE},
units AS (SELECT category_id, (line_total * 10000)::DOUBLE AS x FROM sold_lines),
overall AS (SELECT quantile_cont(x, 0.25) AS low, quantile_cont(x, 0.75) AS high FROM units)
SELECT category_id, count(*) AS line_count,
       quantile_cont(x, 0.25) / 10000 AS p25, quantile_cont(x, 0.75) / 10000 AS p75,
       (SELECT low / 10000 FROM overall) AS overall_p25,
       (SELECT high / 10000 FROM overall) AS overall_p75,
       count(*) FILTER (x >= (SELECT high FROM overall)) AS top_lines
FROM units GROUP BY category_id"""
