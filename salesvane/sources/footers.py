"""Schema validation of every Parquet footer in a table, since Spark's inference reads only one."""

import json
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from salesvane.sources.schemas import SCHEMAS, SchemaError, validate_schema


def validate_file_schemas(
    spark: SparkSession, table_name: str, file_uris: Sequence[str]
) -> None:
    """Raise ``SchemaError`` if any file does not match the table's declared schema.

    Footers are read on the executors, and only the distinct schemas are collected to the driver.
    """
    if not file_uris:
        return
    expected_columns = set(SCHEMAS[table_name].names)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_schema_json(path: str, content: bytes | None = None) -> str:
            file_schema = pq.read_metadata(
                path if content is None else pa.BufferReader(content)
            ).schema
            fields = [
                field
                for field in file_schema.to_arrow_schema()
                if field.name in expected_columns
            ]
            return from_arrow_schema(
                pa.schema(fields), prefer_timestamp_ntz=True
            ).json()

        for batch in batches:
            schemas = [read_schema_json(**row) for row in batch.to_pylist()]
            yield pa.record_batch({"schema": schemas, "path": batch["path"]})

    schemas_df = _listing(spark, file_uris).mapInArrow(
        read_schemas, "schema string, path string"
    )
    for schema_json, path in schemas_df.groupBy("schema").agg(F.min("path")).collect():
        try:
            validate_schema(table_name, StructType.fromJson(json.loads(schema_json)))
        except SchemaError as error:
            raise SchemaError(f"{error} (in {path})") from None


def _listing(spark: SparkSession, file_uris: Sequence[str]) -> DataFrame:
    """Return each file's ``path``, plus its ``content`` if Arrow cannot open the file system."""
    try:
        FileSystem.from_uri(file_uris[0])
    except (OSError, pa.ArrowException):
        binary_files_df = spark.read.format("binaryFile").load(
            [unquote(uri) for uri in file_uris]
        )
        return binary_files_df.select("path", "content")
    return spark.createDataFrame(pa.table({"path": list(file_uris)}))
