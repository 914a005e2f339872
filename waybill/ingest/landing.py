"""Read deliveries from the landing folder as numbered lines.

A delivery is a UTF-8 text file, identified by its relative path. A large one may instead arrive
in chunks of consecutive lines, each in a partition `delivery=<name hash>/first_line=<number>`.
The `_names` folder then stores the name, which may be any string. Files whose names start with `.`
or `_` are ignored, so an upload can use such a name until it is complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    floor,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    url_decode,
    when,
)

from waybill.ingest.validation import CheckedLines, validate_lines
from waybill.operators.joins import broadcast_if_small
from waybill.sources import storage
from waybill.sources.files import FILE_STREAM_OPTIONS

_CHUNK_PATH_PATTERN = r"\Adelivery=([0-9a-f]+)/first_line=(-?[0-9]+)/"
_LINES_PER_CHUNK = 1_000_000
_FILE_NAMES_SCHEMA = "delivery string, file_name string"
_BYTE_ORDER_MARK = "\ufeff"


class LandingFolder:
    """An append-only folder of complete, immutable deliveries in shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._names = f"{folder}/_names"

    def restore(self, lines: DataFrame, piece_lines: int = _LINES_PER_CHUNK) -> None:
        """Restore deliveries from archived `file_name`, `line_no` and `line_text` rows.

        Deliveries are written in chunks, so that no single task has to write a whole large file.
        """
        line_no = col("line_no")
        text = col("line_text")
        delivery = sha2("file_name", 256).alias("delivery")
        names = lines.select("file_name").distinct().select(delivery, "file_name")
        names.write.parquet(f"{self._names}/table", mode="append")

        chunks = lines.withColumn(
            "piece", floor((line_no - 1) / piece_lines)
        ).repartition(self._spark.sparkContext.defaultParallelism, "file_name", "piece")
        window = Window.partitionBy("file_name", "piece").orderBy(line_no)
        is_run_start = ~lag(line_no).over(window).eqNullSafe(line_no - 1)
        run_start = when(is_run_start, struct(delivery, line_no.alias("first_line")))
        run_key = last(run_start, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

        # The reader strips a file's leading byte order mark, so double it to preserve the original.
        has_bom = (line_no == col("first_line")) & text.startswith(_BYTE_ORDER_MARK)
        escaped_text = when(has_bom, concat(lit(_BYTE_ORDER_MARK), text)).otherwise(
            text
        )
        (
            chunks.withColumn("run", run_key)
            .select("run.*", line_no, text)
            .sortWithinPartitions("delivery", "first_line", line_no)
            .select("delivery", "first_line", escaped_text.alias("line_text"))
            .write.mode("append")
            .partitionBy("delivery", "first_line")
            .text(self._folder, lineSep="\r\n")
        )

    def read(self) -> DataFrame:
        """Read the raw lines of all deliveries, as input for `checked`."""
        reader = self._spark.read.options(recursiveFileLookup=True)
        return _with_file_metadata(reader.text(self._folder, lineSep="\n"))

    def watch(self) -> DataFrame:
        """Stream the raw lines of deliveries as they arrive."""
        reader = self._spark.readStream.options(**FILE_STREAM_OPTIONS)
        return _with_file_metadata(reader.text(self._folder, lineSep="\n"))

    def checked(self, raw: DataFrame) -> CheckedLines:
        """Validate and number raw lines, reading each file and validating each line only once.

        Spark splits a large file into blocks. A line's number is its position in its block plus
        the line count of earlier blocks, which avoids shuffling lines. Validation results and
        positions are materialized in shared storage, so losing an executor can't change them.
        """
        lines = storage.snapshot(
            validate_lines(raw).withColumn("place", monotonically_increasing_id())
        )
        start = F.min("place")
        block_stats = lines.groupBy("path", "block").agg(
            count("*").alias("lines"),
            start.alias("start"),
            F.min(when(col("is_header"), col("place")))
            .eqNullSafe(start)
            .alias("has_header"),
        )
        window = Window.partitionBy("file_name", "path").orderBy("block")
        first_line = col("first_line") + F.sum("lines").over(window) - col("lines")
        valid_header = col("has_header") & (col("first_line") == 1)
        blocks = storage.snapshot(
            self._with_delivery(block_stats)
            .repartition("file_name")
            .withColumn("first_line", first_line)
            .withColumn(
                "accepted", bool_or(valid_header).over(Window.partitionBy("file_name"))
            )
        )
        line_no = col("first_line") + col("place") - col("start")
        joined = lines.join(broadcast_if_small(blocks), ["path", "block"])
        files = blocks.groupBy("file_name", "accepted").agg(
            F.sum("lines").alias("line_count")
        )
        return CheckedLines(joined.withColumn("line_no", line_no), files)

    def _with_delivery(self, files: DataFrame) -> DataFrame:
        """Add the delivery's `file_name` and the `first_line` number for each `path`."""
        path = _unescaped(regexp_replace("path", r"\A[^:/]+:(//[^/]*)?", ""))
        rel_path = substr(
            path, lit(len(storage.absolute_path(self._spark, self._folder)) + 2)
        )
        if not storage.exists(self._spark, self._names):
            return files.withColumns({"file_name": rel_path, "first_line": lit(1)})
        delivery, first_line = (
            regexp_extract(rel_path, _CHUNK_PATH_PATTERN, group) for group in (1, 2)
        )
        names = (
            self._spark.read.schema(_FILE_NAMES_SCHEMA)
            .parquet(f"{self._names}/table")
            .distinct()
        )
        joined = files.withColumn("delivery", delivery).join(names, "delivery", "left")
        return joined.withColumns(
            {
                "file_name": coalesce("file_name", rel_path),
                "first_line": coalesce(first_line.try_cast("long"), lit(1)),
            }
        )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    line = col("value")
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        stripped.alias("line_text"),
    )


def _unescaped(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
