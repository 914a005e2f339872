"""Readers and writers for CSV and Parquet exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMATS = {"csv": ("csv",), "parquet": ("parquet",), "both": ("parquet", "csv")}
FORMAT_CHOICES = tuple(_FORMATS)

# UTF-8 with a header row; quotes inside a field are escaped by doubling.
_CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}

# Multiline CSV files are not splittable, so cap each file at a size one task can read.
_MAX_ROWS_PER_CSV_FILE = 2_000_000

# Streaming file source options. By default Spark ignores files over a week older than the newest.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def resolve_formats(choice: str) -> tuple[str, ...]:
    """Resolve `csv`, `parquet` or `both` to file formats. Raise `ValueError` for other values."""
    if choice not in _FORMATS:
        raise ValueError(
            f"Unknown format {choice!r}; choose from {', '.join(FORMAT_CHOICES)}"
        )
    return _FORMATS[choice]


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV part files.

    Values are preserved, except that nulls and empty strings become indistinguishable.
    """
    df.write.options(
        **_CSV_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=_MAX_ROWS_PER_CSV_FILE,
    ).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV, inferring the schema if none is given.

    Fails on a malformed record or a header that doesn't match the schema. For external files,
    prefer `waybill.ingest`, which quarantines bad records.
    """
    reader = spark.read.options(**_CSV_DIALECT, multiLine=True, mode="FAILFAST")
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=False
    )


def export(df: DataFrame, export_dir: str, file_format: str = "csv") -> None:
    """Write `df` to `<export_dir>/csv`, `<export_dir>/parquet` or both, overwriting existing data.

    With both formats, the CSV is written from the Parquet output, so `df` is evaluated only once
    and the two exports are consistent.
    """
    formats = resolve_formats(file_format)
    if "parquet" in formats:
        df.write.parquet(f"{export_dir}/parquet", mode="overwrite")
        df = read_export(df.sparkSession, export_dir, "parquet", df.schema)
    if "csv" in formats:
        write_csv(df, f"{export_dir}/csv")


def read_export(
    spark: SparkSession, export_dir: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the `csv` or `parquet` output of an export."""
    if file_format == "csv":
        return read_csv(spark, f"{export_dir}/csv", schema)
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(f"{export_dir}/parquet")
    raise ValueError(f"Unknown format {file_format!r}; choose csv or parquet")
