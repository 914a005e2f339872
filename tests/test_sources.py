import csv
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    collect_rows,
    stopping_at_marker,
)
from waybill.sources import files, storage
from waybill.sources.batch_table import BatchTable, KeyedTable
from waybill.sources.catalog import Lakehouse, RowCountMismatchError

# Synthetic strings that CSV writers tend to corrupt.
EDGE_CASE_STRINGS = [
    *[
        " padded ",
        "NULL",
        'say "hi", twice',
        "a\\",
        '\\"',
        '""',
        "#note",
        "\x00",
        "Kraków",
    ],
    *["a\nb", "a\r\nb", "\r", "x" * 100_000, None],
]


def test_parquet_and_csv_exports_round_trip_edge_case_strings(spark, tmp_path):
    rows = [(text, 1e7 + 0.01, text) for text in EDGE_CASE_STRINGS]
    schema = "first string, amount double, last string"
    files.export(create_df(spark, [("old", 1.0, "old")], schema), str(tmp_path), "both")
    files.export(
        create_df(spark, [*rows, ("", None, "")], schema), str(tmp_path), "both"
    )
    assert_rows_equal(
        files.read_export(spark, str(tmp_path), "parquet", schema),
        [*rows, ("", None, "")],
    )
    assert_rows_equal(
        files.read_export(spark, str(tmp_path), "csv", schema), [*rows, (None,) * 3]
    )


def test_csv_export_is_readable_by_standard_parser(spark, tmp_path):
    files.export(
        create_df(spark, [('Kraków, "Old"', None)], "city string, n int"), str(tmp_path)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["csv"]
    text = "".join(path.read_text("utf-8") for path in (tmp_path / "csv").glob("*.csv"))
    assert list(csv.reader(text.splitlines())) == [["city", "n"], ['Kraków, "Old"', ""]]


def test_read_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\nx,y\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_load_csv_infers_schema_when_not_provided(lakehouse, tmp_path):
    (tmp_path / "costs.csv").write_bytes(b"id,count,cost\r\nP1,2,3.5\r\nP2,,4\r\n")
    df = lakehouse.load_csv("costs", str(tmp_path))
    assert df.dtypes == [("id", "string"), ("count", "int"), ("cost", "double")]


def test_table_changes_only_when_draft_is_published(spark, lakehouse):
    lakehouse.replace("numbers", spark.range(1))
    with pytest.raises(Exception, match="broken source"):
        lakehouse.replace(
            "numbers", spark.range(1).where(raise_error("broken source").isNull())
        )
    draft = lakehouse.draft("numbers", spark.range(5, 7))
    draft.check_row_count(2)
    with pytest.raises(RowCountMismatchError, match="holds 2 rows, expected 3"):
        draft.check_row_count(3)
    assert_rows_equal(lakehouse.read("numbers"), [(0,)])
    spark.sql(f"DROP TABLE {lakehouse.name_of('numbers')}")
    assert_rows_equal(lakehouse.read("numbers"), [(0,)])
    assert_rows_equal(lakehouse.publish(draft), [(5,), (6,)])


def test_warehouse_table_supports_self_overwrite(spark):
    lakehouse = Lakehouse(spark, "unlocated")
    assert not lakehouse.has("numbers")
    original_df = lakehouse.replace("numbers", spark.range(2))
    assert_rows_equal(
        lakehouse.replace("numbers", original_df.selectExpr("id + 5 AS `a b`")),
        [(5,), (6,)],
    )


def test_table_uses_configured_location_and_fully_qualified_name(spark, tmp_path):
    lakehouse = Lakehouse(spark, "located", location=str(tmp_path / "it's here"))
    lakehouse.create_schema()
    for count in (5, 3):
        lakehouse.replace("numbers", spark.range(count))
    assert spark.sql("SELECT * FROM spark_catalog.located.numbers").count() == 3
    assert str(tmp_path / "it's here" / "numbers") in lakehouse.folder_of("numbers")
    assert spark.read.parquet(lakehouse.folder_of("numbers")).count() == 3


def test_partitions_are_recovered_when_catalog_entry_is_missing(spark, lakehouse):
    schema = "n int, part string"
    lakehouse.replace(
        "parts", create_df(spark, [(1, "a"), (2, "b")], schema), partition_by="part"
    )
    spark.sql(f"DROP TABLE {lakehouse.name_of('parts')}")
    df = lakehouse.replace_partition(
        "parts", create_df(spark, [(3, "b")], schema), "part", "b"
    )
    assert_rows_equal(df, [(1, "a"), (3, "b")])
    with pytest.raises(LookupError):
        lakehouse.read("never_written")


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    for master in ("yarn", "local-cluster[2,1,1024]"):
        mock_spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR):
            storage.get_shared_folder(mock_spark)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second and spark.conf.get(storage.CHECKPOINT_DIR) in first


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert_rows_equal(table.read(), [])
    table.commit(0, spark.range(1))
    with stopping_at_marker(0):
        table.commit(1, spark.range(50, 60))
    assert_rows_equal(table.read(), [(0,)])

    table.commit(1, spark.range(1, 2))
    mtimes_before = get_file_mtimes(tmp_path)
    table.commit(1, spark.range(70, 80))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(table.read(before=1), [(0,)])
    assert_rows_equal(table.read_batch(1), [(1,)])


def test_compaction_limits_batch_folder_count(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = BatchTable(spark, str(tmp_path), "id bigint", sum_ids, max_folders=3)
    for batch_id in range(12):
        table.commit(batch_id, spark.range(batch_id, batch_id + 1))
        assert collect_rows(table.read()) == [(sum(range(batch_id + 1)),)]
    assert collect_rows(table.read(before=11)) == [(55,)]
    assert len(list(tmp_path.glob("batches-*"))) - len(table.superseded_folders()) <= 4
    assert len(list(tmp_path.glob("_committed/batches-*"))) <= 4
    with pytest.raises(ValueError, match="latest"):
        table.read(before=3)


def test_keyed_table_upsert_keeps_latest_row_per_key(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(0, create_df(spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], schema))
    delete_keys_df = create_df(spark, [("a",), ("b",), ("absent",)], "key string")
    table.upsert(
        1, create_df(spark, [("a", 2), (None, None)], schema), delete=delete_keys_df
    )
    expected = [("a", 2), ("c", 1), (None, None)]
    assert_rows_equal(table.read(), expected)
    table.batches.compact()
    assert_rows_equal(table.read(), expected)
