"""Forecasts of next month's surcharges and bills, with 80% prediction intervals."""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log10,
    percentile,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from waybill.billing.rate_history import build_rate_periods, with_rate
from waybill.functions.time import decay_weight, hours, timestamp_literal, month_start
from waybill.operators.joins import lookup_join
from waybill.sources.storage import checkpoint

INTERVAL_COVERAGE = 0.8

_HALF_LIFE_DAYS = 45
_EPOCH_MONTH = date(1970, 1, 1)


def get_latest_month(history: DataFrame) -> date:
    """Return the start of the latest shipment's month, or 1970-01-01 if none has a timestamp."""
    return history.agg(month_start(F.max("shipped_at"))).first()[0] or _EPOCH_MONTH


def month_after(day: date) -> date:
    """Return the first day of the following month."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def forecast_surcharges(changes: DataFrame, month: date) -> DataFrame:
    """Forecast each region's mean surcharge for a month, with a prediction interval.

    The forecast uses rates announced before the month and carries the last rate forward. The
    interval, `surcharge_low` to `surcharge_high`, is based on this method's absolute errors over
    all earlier month-long windows.
    """
    end = month_after(month)
    days = (end - month).days
    periods = build_rate_periods(
        changes.where(col("recorded_at") < timestamp_literal(month))
    )
    first_day = least(F.min("valid_from").cast("date"), lit(month))
    date_range = sequence(first_day, lit(end - timedelta(1))).alias("day")
    calendar = (
        periods.groupBy("region").agg(date_range).withColumn("day", explode("day"))
    )
    noon_samples = calendar.withColumn(
        "shipped_at", col("day").cast("timestamp_ntz") + hours(12)
    )

    rate, day = col("fuel_surcharge"), col("day")
    horizon_window = Window.partitionBy("region").orderBy("day").rowsBetween(1, days)
    abs_error = when(
        date_add(day, days) < month, F.abs(avg(rate).over(horizon_window) - rate)
    )
    forecast = avg(when(day >= month, rate))
    margin = coalesce(percentile("miss", INTERVAL_COVERAGE), F.max(rate) - F.min(rate))
    return (
        with_rate(noon_samples, periods)
        .dropna()
        .withColumn("miss", abs_error)
        .groupBy("region")
        .agg(
            lit(month).alias("forecast_month"),
            forecast.alias("surcharge"),
            (forecast - margin).alias("surcharge_low"),
            (forecast + margin).alias("surcharge_high"),
        )
    )


def forecast_account_bills(
    history: DataFrame, changes: DataFrame, month: date
) -> DataFrame:
    """Forecast a month's parcel count, surcharge and bill for each account with prior shipments.

    Past shipments are extrapolated with exponential decay weights and priced at the forecast
    surcharges; regions with no announced rates add no surcharge. `surcharge` is the per-parcel
    average over the account's region mix, so `parcels * surcharge` equals `surcharge_total`. The
    bill's prediction interval combines the surcharge interval with sampling variance in parcel
    count and price, modelling arrivals as a Poisson process.
    """
    past_shipments = history.where(col("shipped_at") < timestamp_literal(month))
    past_shipments = past_shipments.dropna(subset=["account_id", "shipping_cost"])
    age = date_diff(lit(month), col("shipped_at").cast("date"))
    days = past_shipments.agg(F.max(age)).first()[0] or 1
    daily_decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    weighted_days = daily_decay * (1 - daily_decay**days) / (1 - daily_decay)
    scale = (month_after(month) - month).days / weighted_days

    rate_cols = ["surcharge", "surcharge_low", "surcharge_high"]
    region_rates = checkpoint(
        forecast_surcharges(changes, month).select("region", *rate_cols)
    )
    shipments = lookup_join(past_shipments, region_rates, ["region"], "left").fillna(
        0.0, rate_cols
    )

    # Weight each past shipment by its expected number of occurrences in the forecast month.
    weight = scale * decay_weight(age, _HALF_LIFE_DAYS)
    amount = col("shipping_cost") + col("surcharge")
    bill = F.sum(weight * amount)

    # Sampling variance comes from both the history and the forecast month. A fractional
    # pseudocount keeps the interval from collapsing to near zero for long-inactive accounts.
    variance = F.sum(weight * (1 + weight) * amount**2) + scale * avg(amount**2) / 3
    sampling_margin = NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2) * sqrt(variance)
    rate_margin = F.sum(weight * (col("surcharge_high") - col("surcharge")))
    margin = hypot(sampling_margin, rate_margin)
    return shipments.groupBy("account_id").agg(
        lit(month).alias("forecast_month"),
        F.sum(weight).alias("parcels"),
        *[
            (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
            for name in rate_cols
        ],
        F.sum(weight * col("shipping_cost")).alias("base_total"),
        F.sum(weight * col("surcharge")).alias("surcharge_total"),
        bill.alias("bill"),
        greatest(bill - margin, least(bill, lit(0.0))).alias("bill_low"),
        (bill + margin).alias("bill_high"),
    )


def backtest(history: DataFrame, changes: DataFrame, month: date) -> DataFrame:
    """Compare a past month's forecast with actual bills, bucketing accounts by forecast volume.

    Buckets start at 0, 1, 10, 100 parcels and so on. Accounts that were new in the month have no
    forecast and fall in the null bucket. `coverage` is the fraction of accounts whose bill, at the
    actual surcharges, fell within its prediction interval.
    """
    shipped = history.where(month_start(col("shipped_at")) == month)
    billable = shipped.dropna(subset=["account_id", "shipping_cost"])
    billed = with_rate(billable, build_rate_periods(changes))
    amount = col("shipping_cost") + zeroifnull("fuel_surcharge")
    actual_bills = billed.groupBy("account_id").agg(F.sum(amount).alias("actual"))
    parcels = col("parcels")
    actual = col("actual")
    bucket = when(parcels >= 1, F.pow(10, floor(log10(parcels)))).when(parcels < 1, 0)
    within_interval = actual.between(col("bill_low"), col("bill_high")).eqNullSafe(True)
    return (
        forecast_account_bills(history, changes, month)
        .join(actual_bills, "account_id", "full")
        .fillna(0.0, ["bill", "actual"])
        .groupBy(
            lit(month).alias("forecast_month"),
            bucket.cast("long").alias("parcels_from"),
        )
        .agg(
            count("*").alias("accounts"),
            F.sum("bill").alias("forecast_total"),
            F.sum(actual).alias("actual_total"),
            avg(F.abs(col("bill") - actual)).alias("mean_error"),
            avg(within_interval.cast("int")).alias("coverage"),
        )
    )
