"""Write all six reports in one run."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from salesvane.functions.numbers import Number, exact
from salesvane.plans import allocation, reports
from salesvane.plans.relations import with_shared_sold_lines
from salesvane.sources import folders
from salesvane.sources.tables import SalesTables

logger = logging.getLogger(__name__)

# Sidecar file next to each report's Parquet files that records the settings used to write it.
SETTINGS_FILE = "_settings.txt"

_LINE_LEVEL_REPORTS = {
    "product_growth_matrix",
    "cross_sell_priority",
    "territory_scorecard",
}


def write_report_pack(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: date,
    budget: Number = allocation.DEFAULT_BUDGET,
) -> DataFrame:
    """Write each report to ``<output_folder>/<report>`` and return their row and column counts.

    Each report is published atomically and skipped by later runs, so rerunning resumes an
    interrupted run. Use a new output folder when the data or settings change.
    """
    tables = SalesTables.from_folder(spark, input_folder)
    tables.check()
    builders: dict[str, Callable[[SalesTables], DataFrame]] = {
        "territory_quartiles": reports.territory_quartiles,
        "product_growth_matrix": reports.product_growth_matrix,
        "customer_segments": partial(reports.customer_segments, as_of=as_of),
        "cross_sell_priority": reports.cross_sell_priority,
        "territory_scorecard": reports.territory_scorecard,
        "budget_allocation": partial(reports.budget_allocation, budget=budget),
    }
    settings = (
        f"input={input_folder.rstrip('/')} as_of={as_of} budget={exact(budget):.4f}"
    )

    completed = {
        name for name in builders if folders.exists(spark, f"{output_folder}/{name}")
    }
    for name in completed:
        stored_settings = folders.read_text(
            spark, f"{output_folder}/{name}/{SETTINGS_FILE}"
        )
        if stored_settings != settings:
            raise FileExistsError(
                f"{output_folder}/{name} was written with {stored_settings}"
            )
    if len(_LINE_LEVEL_REPORTS - completed) > 1:
        tables = with_shared_sold_lines(tables)

    def write_report(name: str) -> DataFrame:
        path = f"{output_folder}/{name}"
        if name not in completed:
            with folders.publish(spark, path) as temp_path:
                builders[name](tables).write.parquet(temp_path)
                folders.write_text(spark, f"{temp_path}/{SETTINGS_FILE}", settings)
        logger.info("%s %s", "kept" if name in completed else "wrote", path)
        report = spark.read.parquet(path)
        return report.select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            lit(len(report.columns)).cast("long").alias("column_count"),
        )

    # Run concurrently so one report's scans keep the cluster busy during another's small last stages.
    with ThreadPoolExecutor(len(builders)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in builders
        ]
    return reduce(DataFrame.union, (future.result() for future in futures))
