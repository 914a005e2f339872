"""Helpers for building inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill import schemas, settings
from waybill.sources import storage

START_TIME = datetime(2024, 3, 1)

# Force small inputs through the code paths for skewed keys and large lookup tables.
LARGE_DATA_CONF = {
    settings.SLICE_ROWS: 5,
    settings.BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

DATASET_KINDS = ("sample", "awkward", "awkward_as_if_large", "empty")

_SQL_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_data_dir(scale: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {scale}",
            pytrace=False,
        )
    return os.path.join(base_dir, scale)


def at(hours: float | None) -> datetime | None:
    return None if hours is None else START_TIME + timedelta(hours=hours)


def make_shipment(package_id: str = "PKG-000001", **overrides) -> tuple:
    """Build a valid shipping history row with optional column overrides."""
    defaults = ("Oslo", "Paris", "EU_WEST", "Delayed", 10.0, 20.0, START_TIME, 1)
    row = dict(zip(schemas.HISTORY_COLUMNS, (package_id, *defaults)))
    assert overrides.keys() <= row.keys()
    return tuple({**row, **overrides}.values())


def make_correction(
    correction_id: int, change_type: str, hour: float, package_id: str, **overrides
) -> tuple:
    """Build a change feed row timestamped `hour` hours from `START_TIME`."""
    return (
        correction_id,
        change_type,
        at(hour),
        *make_shipment(package_id, **overrides),
    )


def make_scan(
    scan_id,
    package_id,
    hour,
    status="In-Transit",
    city="Oslo",
    received=None,
    note=None,
):
    """Build a scan row; `hour` and `received` are offsets in hours from `START_TIME`."""
    return (
        scan_id,
        package_id,
        city,
        status,
        at(hour),
        at(received or hour or 0),
        note,
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a dataset directory of Parquet files; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with _connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    with _connect(data_dir) as connection:
        expected = connection.sql(query)
        spark_types = [
            _SQL_TO_SPARK_TYPES[str(sql_type)] for sql_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_marker(number: int) -> Iterator[None]:
    """Inject a crash just before marker write `number` (zero-based) and assert the block raises."""
    original_write = storage.write_marker
    call_counter = count()

    def write_or_crash(spark: SparkSession, location: str) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        original_write(spark, location)

    with mock.patch.object(storage, "write_marker", write_or_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def drop_cached_blocks(spark: SparkSession) -> None:
    """Evict all cached partitions to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    for rdd_id in jsc.getPersistentRDDs():
        jsc.sc().env().blockManager().removeRdd(rdd_id)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under a local directory."""
    paths = Path(str(directory).removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def _connect(data_dir: str):
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted
