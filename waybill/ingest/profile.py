"""Profile delivered files: schema inference and duplicate file detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from waybill.functions import csv_text
from waybill.operators.joins import lookup_join
from waybill.sources.storage import checkpoint

# Ordered from narrowest to widest; a column gets the widest type that any of its values requires.
_INFERRED_TYPES = ("bigint", "double", "string")


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return each file's columns, with their non-empty value count (`filled`) and `inferred_type`.

    The first line is always the header. Inference uses all lines with the same number of validly
    quoted fields, except repeated headers. Types are inferred per file to expose schema drift.
    """
    fields = csv_text.split_raw_fields(col("line_text"))
    headers = checkpoint(
        lines.where(col("line_no") == 1).select(
            "file_name", col("line_text").alias("header"), fields.alias("names")
        )
    )
    header_widths = headers.select(
        "file_name", "header", array_size("names").alias("width")
    )
    value = csv_text.unquote(col("field"))
    type_index = (
        when(csv_text.is_plain_integer(value), _INFERRED_TYPES.index("bigint"))
        .when(csv_text.is_plain_decimal(value), _INFERRED_TYPES.index("double"))
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    valid_fields = when(array_size("fields") == col("width"), col("fields"))
    column_stats = (
        lookup_join(lines, header_widths, ["file_name"])
        .where(col("line_text") != col("header"))
        .select("file_name", "width", fields.alias("fields"))
        .select("file_name", posexplode(valid_fields).alias("place", "field"))
        .where(value != "")
        .groupBy("file_name", "place")
        .agg(count("*").alias("filled"), F.max(type_index).alias("widest"))
    )
    columns = headers.select("file_name", posexplode("names").alias("place", "field"))
    widest_type_index = coalesce("widest", lit(_INFERRED_TYPES.index("string")))
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("field_no"),
        value.alias("column_name"),
        zeroifnull("filled").alias("filled"),
        get(lit(list(_INFERRED_TYPES)), widest_type_index).alias("inferred_type"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return duplicate files, with `same_as` set to the identical file whose name sorts first.

    Loads identify files by name, so each duplicate would bill its shipments again. Files are
    compared by a 128-bit fingerprint aggregated from per-line hashes, regardless of row order.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "line_no", "line_text")) for seed in range(2)]
    files = checkpoint(
        lines.groupBy("file_name").agg(
            count("*").alias("line_count"), array(*hashes).alias("fingerprint")
        )
    )
    content_keys = ["line_count", "fingerprint"]
    originals = files.groupBy(*content_keys).agg(F.min("file_name").alias("same_as"))
    is_duplicate = col("file_name") != col("same_as")
    duplicates = lookup_join(files, originals, content_keys, condition=is_duplicate)
    return duplicates.select("file_name", "same_as", "line_count")
