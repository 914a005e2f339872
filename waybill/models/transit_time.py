"""Transit time model that predicts the hours from hand-over to delivery.

A linear regression is fitted to log-transformed hours. This limits the influence of outliers from
very late parcels and bad timestamps, and targets the typical transit time rather than the mean.
"""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p

from waybill.functions.time import hours_between, timestamp_literal
from waybill.models import features
from waybill.tracking.deliveries import (
    PROMISED_HOURS,
    filter_delivery_scans,
    with_delivered_at,
)


def train(history: DataFrame, scans: DataFrame, cutoff: date, folder: str) -> None:
    """Train on shipments delivered before `cutoff` and save the model under `folder`."""
    shipped = history.where(col("shipped_at") < timestamp_literal(cutoff))
    with_actuals = _with_actual_hours(
        shipped, scans.where(col("scanned_at") < timestamp_literal(cutoff))
    )
    examples = with_actuals.withColumn("label", log1p("actual_hours")).dropna(
        subset="label"
    )
    estimator = LinearRegression(solver="normal")
    prior_labels = [math.log1p(PROMISED_HOURS)]
    features.fit_and_save(
        examples, estimator, prior_labels, shrink=5, path=_model_path(folder)
    )


def score(history: DataFrame, scans: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Return `predicted_hours` and any known `actual_hours` for shipments on or after `cutoff`."""
    shipped = history.where(col("shipped_at") >= timestamp_literal(cutoff))
    predictions = features.score_with_saved_model(shipped, _model_path(folder)).select(
        "package_id",
        "shipped_at",
        greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours"),
    )
    with_actuals = _with_actual_hours(
        predictions, scans.where(col("scanned_at") >= timestamp_literal(cutoff))
    )
    return with_actuals.select(
        "package_id", "shipped_at", "actual_hours", "predicted_hours"
    )


def _with_actual_hours(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    hours = hours_between(col("shipped_at"), col("delivered_at"))
    return with_delivered_at(shipments, filter_delivery_scans(scans)).withColumn(
        "actual_hours", hours
    )


def _model_path(folder: str) -> str:
    return f"{folder}/transit_time"
