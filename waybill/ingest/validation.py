"""Validate delivered lines against the declared shipment schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, get, lit, nullif, when

from waybill import schemas
from waybill.functions import csv_text
from waybill.operators.joins import lookup_join
from waybill.sources.storage import checkpoint

HEADER = ",".join(schemas.SHIPMENT_COLUMNS)
REJECTED_LINE_SCHEMA = (
    "file_name string, line_no bigint, reason string, line_text string"
)

_NUMERIC_COLUMNS = ("weight_kg", "shipping_cost")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `fault` (the validation error, if any) and `is_header`, based on `line_text` alone."""
    line = col("line_text")
    untyped_patterns = [csv_text.ANY_FIELD_PATTERN] * len(schemas.SHIPMENT_COLUMNS)
    typed_patterns = [
        (
            csv_text.DECIMAL_OR_EMPTY_FIELD_PATTERN
            if name in _NUMERIC_COLUMNS
            else csv_text.ANY_FIELD_PATTERN
        )
        for name in schemas.SHIPMENT_COLUMNS
    ]
    missing_id = when(line.startswith(",") | line.startswith('"",'), "missing_id")
    error = (
        when(csv_text.matches_field_patterns(line, typed_patterns), missing_id)
        .when(
            csv_text.matches_field_patterns(line, untyped_patterns),
            missing_id.otherwise("bad_number"),
        )
        .otherwise("bad_shape")
    )
    return lines.withColumns({"fault": error, "is_header": line == HEADER})


@dataclass(frozen=True)
class CheckedLines:
    """Numbered lines, each classified as a shipment, a rejected line or an accepted header.

    `lines` holds the output of `validate_lines` plus the file-level `accepted` flag. `files` holds
    `accepted` and `line_count` for each `file_name`.

    A line is rejected for the first of these reasons that applies:

    - `bad_header`: its file doesn't begin with exactly `HEADER`, so no column can be trusted.
    - `bad_shape`: it doesn't consist of seven validly quoted fields.
    - `missing_id`: its first field is empty.
    - `bad_number`: its weight or cost is neither empty nor a plain decimal.

    Values aren't trimmed or checked for plausibility; `waybill.quality` handles that.
    """

    lines: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, numbered_lines: DataFrame) -> "CheckedLines":
        """Validate a DataFrame of `file_name`, `line_no` and `line_text`."""
        lines = validate_lines(numbered_lines)
        files = checkpoint(
            lines.groupBy("file_name").agg(
                bool_or((col("line_no") == 1) & col("is_header")).alias("accepted"),
                count("*").alias("line_count"),
            )
        )
        return cls(
            lookup_join(lines, files.select("file_name", "accepted"), ["file_name"]),
            files,
        )

    def shipments(self) -> DataFrame:
        """Parse valid lines into typed columns, plus `file_name`. Empty fields become null."""
        valid_lines = self.lines.where(col("accepted") & col("fault").isNull())
        columns = [
            nullif(csv_text.unquote(get("fields", index)), lit(""))
            .cast("double" if name in _NUMERIC_COLUMNS else "string")
            .alias(name)
            for index, name in enumerate(schemas.SHIPMENT_COLUMNS)
        ]
        parsed = valid_lines.withColumn(
            "fields", csv_text.split_raw_fields(col("line_text"))
        )
        return parsed.select(*columns, "file_name")

    def rejected(self) -> DataFrame:
        """Return rejected lines unchanged, with their `file_name`, `line_no` and `reason`."""
        is_data_line = col("line_no") != 1
        reason = when(~col("accepted"), "bad_header").when(is_data_line, col("fault"))
        annotated = self.lines.select(
            "file_name", "line_no", reason.alias("reason"), "line_text"
        )
        return annotated.where(col("reason").isNotNull())
