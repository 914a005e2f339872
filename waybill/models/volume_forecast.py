"""Daily shipment volume forecasts per region."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_diff,
    dayofweek,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from waybill import domain
from waybill.functions.time import decay_weight, timestamp_literal
from waybill.sources.storage import checkpoint

_HALF_LIFE_DAYS = 21


def forecast_volume(
    history: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily `forecast` and `actual` shipment counts per valid region from `start_date`.

    The forecast is a weekly seasonality shared by all regions, multiplied by each region's
    exponentially weighted level. It is fitted on all days before `start_date` and no later ones.
    The window functions run over a calendar of pre-aggregated daily counts.
    """
    end = start_date + timedelta(horizon_days)
    daily_counts = checkpoint(
        history.where(
            (col("shipped_at") < timestamp_literal(end))
            & col("region").isin(*domain.REGIONS)
        )
        .groupBy("region", col("shipped_at").cast("date").alias("ship_day"))
        .agg(count("*").alias("actual"))
    )
    date_range = sequence(
        least(F.min("ship_day"), lit(start_date)), lit(end - timedelta(1))
    )
    calendar = (
        daily_counts.agg(date_range.alias("days"))
        .select(explode("days").alias("ship_day"))
        .withColumn("region", explode(lit(list(domain.REGIONS))))
        .join(daily_counts, ["region", "ship_day"], "left")
    )

    region_window = Window.partitionBy("region")
    in_service = F.sum("actual").over(region_window.orderBy("ship_day")) > 0
    observed = when(in_service & (col("ship_day") < start_date), col("actual"))
    age = date_diff(lit(start_date), "ship_day")
    weight = when(col("seen").isNotNull(), decay_weight(age, _HALF_LIFE_DAYS))
    level = try_divide(
        F.sum(weight * col("seen")).over(region_window),
        F.sum(weight * col("pattern")).over(region_window),
    )
    forecast = coalesce(
        level * col("pattern"), avg("seen").over(region_window), lit(0.0)
    )
    return (
        calendar.fillna({"actual": 0})
        .withColumn("seen", observed)
        .withColumn(
            "pattern", avg("seen").over(Window.partitionBy(dayofweek("ship_day")))
        )
        .select("region", "ship_day", "actual", forecast.alias("forecast"))
        .where(col("ship_day") >= start_date)
    )
