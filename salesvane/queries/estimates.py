"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.jobs.reach_sketches import read_reach_sketches, write_reach_sketches
from salesvane.plans import estimates
from salesvane.sources.staging import make_temp_path
from salesvane.sources.tables import SalesTables


def approx_territory_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers and products per territory and year from stored sketches."""
    output_path = make_temp_path(spark, "reach-sketches")
    write_reach_sketches(SalesTables.from_folder(spark, folder), output_path)
    return estimates.estimate_reach(read_reach_sketches(spark, output_path))


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quartiles per territory and year."""
    return estimates.estimate_order_value_percentiles(
        SalesTables.from_folder(spark, folder)
    )


def approx_customer_tertiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign accounts to approximate revenue and frequency tertiles; ties share a tertile."""
    return estimates.estimate_customer_tertiles(SalesTables.from_folder(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return products on at least 0.1% of all order lines, with estimated line counts."""
    return estimates.estimate_best_sellers(SalesTables.from_folder(spark, folder))
