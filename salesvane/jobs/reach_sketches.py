"""Store HyperLogLog sketches to estimate reach across territories and years without a line scan."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.plans.estimates import reach_sketches
from salesvane.sources import folders
from salesvane.sources.tables import SalesTables


def write_reach_sketches(tables: SalesTables, output_path: str) -> None:
    """Publish one row of sketches per territory and year as a new version of ``output_path``."""
    with folders.publish_version(tables.spark, output_path) as temp_path:
        reach_sketches(tables).write.parquet(temp_path)


def read_reach_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the sketches. Rows can be merged with ``hll_union_agg``."""
    return spark.read.parquet(folders.get_latest_version_path(spark, path))
