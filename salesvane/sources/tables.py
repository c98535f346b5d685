"""Container for the source tables used as input to every analysis."""

from collections.abc import Callable
from functools import cached_property
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesvane.sources import folders
from salesvane.sources.footers import validate_file_schemas
from salesvane.sources.schemas import SALES_TABLES, SCHEMAS, validate_schema

# Maps each table path to its (path signature, schema) at the last validation.
_validated_schema_cache: dict[str, tuple[tuple, StructType]] = {}


def _read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and validate the schema of every file.

    Validation triggers Spark jobs, so the result is cached until the path signature changes.
    """
    path = f"{folder}/{name}.parquet"
    signature = folders.get_path_signature(spark, path)
    cached_signature, schema = _validated_schema_cache.get(path, (None, None))
    if signature and signature == cached_signature:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    validate_schema(name, df.schema)
    if len(files := df.inputFiles()) > 1:
        validate_file_schemas(spark, name, files)
    _validated_schema_cache[path] = signature, df.schema
    return df


def list_table_files(spark: SparkSession, folder: str, name: str) -> set[str]:
    """Return the URIs of the files currently in ``<folder>/<name>.parquet``."""
    return set(
        spark.read.schema(SCHEMAS[name])
        .parquet(f"{folder}/{name}.parquet")
        .inputFiles()
    )


class SalesTables:
    """Lazily loaded source tables, each validated against its schema on first access."""

    def __init__(self, spark: SparkSession, table_loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = table_loader
        # Order lines joined to orders, set when a job materializes that join for several analyses.
        self.sold_lines: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read ``<folder>/<table>.parquet``, which may be a single file or a directory."""
        return cls(spark, lambda name: _read_parquet(spark, folder, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Read ``<database>.<table>``, so that joins benefit from bucketing and statistics."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Self:
        """Wrap existing DataFrames from any source, keyed by table name."""
        return cls(spark, frames.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with some tables overridden, such as orders filtered to one period."""
        return type(self)(
            self.spark,
            lambda name: overrides[name] if name in overrides else getattr(self, name),
        )

    def check(self) -> None:
        """Load and validate all seven sales tables so a long job fails before writing output."""
        for name in SALES_TABLES:
            getattr(self, name)

    def _checked(self, name: str) -> DataFrame:
        df = self._open_table(name)
        validate_schema(name, df.schema)
        expected_columns = SCHEMAS[name].names
        return df if df.columns == expected_columns else df.select(*expected_columns)

    @cached_property
    def territories(self) -> DataFrame:
        """One row per sales territory, with its stored sales and cost totals."""
        return self._checked("territories")

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer. Business accounts have a non-null ``store_id``."""
        return self._checked("customers")

    @cached_property
    def sales_orders(self) -> DataFrame:
        """One row per order. Territory is an attribute of the order, not the customer."""
        return self._checked("sales_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        """One row per order line. There is no primary key; duplicate rows are separate sales."""
        return self._checked("order_lines")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product. Spare parts have a null ``subcategory_id``."""
        return self._checked("products")

    @cached_property
    def subcategories(self) -> DataFrame:
        """One row per subcategory (product line)."""
        return self._checked("subcategories")

    @cached_property
    def categories(self) -> DataFrame:
        """One row per category."""
        return self._checked("categories")

    @cached_property
    def order_changes(self) -> DataFrame:
        """One row per delivery of an order CDC event (insert, update or delete)."""
        return self._checked("order_changes")


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``<folder>/<name>.parquet`` with its declared schema. The source may be empty."""
    try:
        _read_parquet(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
