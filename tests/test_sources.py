"""Tests for source table reads, staging, output publishing and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from salesvane import SalesTables, SchemaError
from salesvane.plans import reports
from salesvane.sources import folders
from salesvane.sources.keyed_table import COMPACT_AFTER_VERSIONS, KeyedTable
from salesvane.sources.staging import drop_staged, self_contained, get_shared_dir, stage
from salesvane.sources.tables import read_table_stream
from tests.small_tables import append_table_file
from tests.support import rows, count_scanned_rows


def test_missing_column_or_wrong_type_raises_schema_error(spark, shop, tmp_path):
    invalid_df = shop.territories.drop("cost_ytd").withColumn("sales_ytd", lit(1.0))
    invalid_df.write.parquet(f"{tmp_path}/territories.parquet")
    error_pattern = "sales_ytd is double, not decimal.*cost_ytd is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        reports.territory_quartiles(SalesTables.from_folder(spark, str(tmp_path)))
    with pytest.raises(SchemaError, match=error_pattern):
        read_table_stream(spark, str(tmp_path), "territories")


def test_overwritten_file_is_revalidated(spark, tmp_path):
    path = tmp_path / "customers.parquet"
    pq.write_table(pa.table({"customer_id": [1], "store_id": [2]}), path)
    assert rows(SalesTables.from_folder(spark, str(tmp_path)).customers) == [(1, 2)]
    pq.write_table(pa.table({"customer_id": [1]}), path)
    with pytest.raises(SchemaError, match="store_id is missing"):
        rows(SalesTables.from_folder(spark, str(tmp_path)).customers)


@pytest.mark.parametrize(
    ("second_file", "problem"),
    [({}, "store_id is missing"), ({"store_id": ["7"]}, "store_id is string")],
)
def test_schema_is_validated_for_every_part_file(spark, tmp_path, second_file, problem):
    source_dir = tmp_path / "with space"
    append_table_file(source_dir, "customers", [(1, None)])
    append_table_file(source_dir, "customers", [(2, 7)])
    assert SalesTables.from_folder(spark, str(source_dir)).customers.count() == 2
    invalid_table = pa.table({"customer_id": [3], **second_file})
    pq.write_table(invalid_table, source_dir / "customers.parquet" / "part-9.parquet")
    with pytest.raises(SchemaError, match=f"{problem}.*part-9"):
        SalesTables.from_folder(spark, str(source_dir)).customers.count()
    with pytest.raises(SchemaError, match=problem):
        read_table_stream(spark, str(source_dir), "customers")


def test_schema_is_validated_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./in", tmp_path.as_uri()
    )
    append_table_file(tmp_path, "customers", [(1, None)])
    pq.write_table(
        pa.table({"customer_id": [3]}), tmp_path / "customers.parquet/part-9.parquet"
    )
    with pytest.raises(SchemaError, match="store_id is missing.*part-9"):
        SalesTables.from_folder(
            spark.newSession(), "viewfs://test/in"
        ).customers.count()


def test_report_requires_only_tables_it_reads(spark, shop):
    tables = SalesTables.from_frames(spark, territories=shop.territories)
    assert reports.territory_quartiles(tables).count() == 5


def test_catalog_tables_allow_extra_columns(spark, shop):
    shop.customers.select(lit("x").alias("note"), "*").createOrReplaceGlobalTempView(
        "customers"
    )
    assert rows(SalesTables.from_catalog(spark, "global_temp").customers) == rows(
        shop.customers
    )


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(5))
    assert stage(staged_df) is staged_df
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert sorted(rows(staged_df)) == [(n,) for n in range(5)]


def test_self_contained_cleans_up_intermediate_files(spark):
    def is_on_disk(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file://")).exists()

    @self_contained
    def double_ids(df):
        intermediate_df = stage(df.selectExpr("id * 2 AS id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    input_df = stage(spark.range(3))
    intermediate_files = []
    result_df = double_ids(input_df)
    assert sorted(rows(result_df)) == [(0,), (2,), (4,)]
    assert is_on_disk(input_df.inputFiles()) and not is_on_disk(intermediate_files)
    drop_staged(result_df)
    assert not is_on_disk(result_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(InterruptedError), folders.publish(
        spark, f"{tmp_path}/out"
    ) as temp_dir:
        spark.range(1).write.parquet(temp_dir)
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_publish_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "theirs.txt").write_text("keep")
    with pytest.raises(FileExistsError), folders.publish(
        spark, f"{tmp_path}/out"
    ) as temp_dir:
        spark.range(1).write.parquet(temp_dir)
    assert [path.name for path in tmp_path.rglob("*")] == ["out", "theirs.txt"]


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), "id long, word string", ["id"])


def changes(spark, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(id, word, removed)")


def test_upserts_deletes_and_time_travel(spark, table):
    assert table.version() is None and rows(table.read()) == []
    table.create(changes(spark, "(1, 'a', false), (2, 'b', false), (3, 'c', false)"))
    table.upsert(changes(spark, "(1, 'x', false), (2, null, true), (9, null, true)"), 1)
    table.upsert(changes(spark, "(2, 'back', false), (1, null, false)"), 5)
    assert sorted(rows(table.read())) == [(1, None), (2, "back"), (3, "c")]
    assert sorted(rows(table.read(at=4))) == [(1, "x"), (3, "c")]
    assert sorted(rows(table.changes(after=0), "id", "removed")) == [
        (1, 0),
        (2, 0),
        (9, 1),
    ]
    assert sorted(rows(table.read(matching=spark.range(2, 9)))) == [
        (2, "back"),
        (3, "c"),
    ]


def test_key_lookup_prunes_files(spark, table, settings):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        table.create(
            spark.range(8_000).selectExpr("id * 7919 % 8000 AS id", "'old' AS word")
        )
        table.upsert(spark.range(0, 8_000, 2).selectExpr("id", "'new' AS word"), 1)
        matched_df = table.read(matching=spark.sql("VALUES (3L), (7000L) AS (id)"))
        assert sorted(rows(matched_df)) == [(3, "old"), (7_000, "new")]
        assert 0 < count_scanned_rows(matched_df) < count_scanned_rows(table.read()) / 3


def test_upsert_ignores_replayed_version_and_rejects_older_version(spark, table):
    table.upsert(changes(spark, "(1, 'first', false)"), 3)
    table.upsert(changes(spark, "(1, 'again', false)"), 3)
    with pytest.raises(ValueError, match="behind"):
        table.upsert(changes(spark, "(1, 'older', false)"), 2)
    assert rows(table.read()) == [(1, "first")]


def test_changes_are_compacted_into_snapshot(spark, table):
    for version in range(COMPACT_AFTER_VERSIONS + 1):
        table.upsert(
            changes(spark, f"({version % 3}, 'v{version}', {version == 6})"), version
        )
    assert sorted(rows(table.read())) == [(1, "v7"), (2, "v8")]
    expired_dirs = table.expired_folders(keep_from=table.version())
    active_dirs = {
        str(Path(path.removeprefix("file://")).parent)
        for path in table.read().inputFiles()
    }
    assert len(expired_dirs) == COMPACT_AFTER_VERSIONS and len(active_dirs) == 2
    assert active_dirs.isdisjoint(expired_dirs)
