"""Test column expressions against plain Python reference implementations."""

import csv
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

from pyspark.sql.functions import col, lit, transform

from tests.support import assert_rows_equal, create_df, collect_rows
from waybill.functions import csv_text, time
from waybill.functions.money import exact_sum
from waybill.functions.shipments import billed_weight, tariff


def parse_fields_strictly(line):
    """Parse a CSV line, returning None if no mix of quoted and unquoted fields reproduces it."""
    values = next(csv.reader([line])) or [""]
    quoting_variants = [
        [
            '"' + value.replace('"', '""') + '"',
            *([] if set(value) & set('",') else [value]),
        ]
        for value in values
    ]
    return values if line in map(",".join, product(*quoting_variants)) else None


def test_csv_splitting_matches_strict_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(8) for chars in product('é,"', repeat=size)
    ]
    line_col = col("line")
    result_df = create_df(spark, [(text,) for text in lines], "line string").select(
        line_col,
        transform(csv_text.split_raw_fields(line_col), csv_text.unquote),
        csv_text.matches_field_patterns(line_col, [csv_text.ANY_FIELD_PATTERN] * 2),
    )
    expected = {text: parse_fields_strictly(text) for text in lines}
    assert_rows_equal(
        result_df, [(text, row, len(row or []) == 2) for text, row in expected.items()]
    )


def test_tariff_matches_decimal_half_even_rounding(spark):
    def round_to_two_places(amount):
        return amount.quantize(Decimal("0.01"), ROUND_HALF_EVEN)

    weight_col = billed_weight(col("id").cast("int"))
    priced_df = spark.range(-2_000, 76_000, 5).select(
        "id", weight_col, tariff(weight_col, lit(1_234))
    )
    for grams, kilograms, cost in collect_rows(priced_df):
        assert kilograms == round_to_two_places(Decimal(grams) / 1_000)
        assert cost == round_to_two_places(
            Decimal("16.84") + Decimal("0.85") * kilograms
        )


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    amounts_df = create_df(spark, [(0.1,), (0.2,), (-0.3,)] * 1_000, "amount double")
    assert collect_rows(amounts_df.repartition(7).agg(exact_sum("amount"))) == [(0.0,)]


def test_time_functions_ignore_session_timezone_dst(spark):
    dst_gap = datetime(2024, 3, 31, 2, 30, 0, 1)
    dst_overlap = datetime(2023, 10, 29, 2, 30)
    epoch, ts_col = datetime(1970, 1, 1), col("at")
    timestamps = [
        dst_gap,
        dst_overlap,
        epoch - timedelta(microseconds=1),
        datetime.min,
        datetime.max,
    ]
    result_df = create_df(
        spark, [(ts,) for ts in timestamps], "at timestamp_ntz"
    ).select(
        time.epoch_micros(ts_col),
        time.epoch_hour(ts_col),
        time.hour_start(ts_col),
        time.month_start(ts_col),
    )
    expected = [
        (
            (ts - epoch) // timedelta(microseconds=1),
            (ts - epoch) // timedelta(hours=1),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date().replace(day=1),
        )
        for ts in timestamps
    ]
    assert_rows_equal(result_df, expected)
