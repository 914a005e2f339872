"""Logistic regression model for the probability that a new shipment is delayed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from waybill.functions.shipments import has_known_status, is_delayed
from waybill.models import convergence, features


def train(history: DataFrame, folder: str) -> None:
    """Train on shipments with a known status and save the model under `folder`."""
    examples = history.where(has_known_status()).withColumn(
        "label", is_delayed().cast("double")
    )
    estimator = LogisticRegression(maxIter=convergence.MAX_ITERATIONS, tol=1e-4)
    features.fit_and_save(
        examples, estimator, [0.0, 1.0], shrink=25, path=_model_path(folder)
    )


def score(history: DataFrame, folder: str) -> DataFrame:
    """Predict each shipment's `risk` with the saved model, including `delayed` where known."""
    return features.score_with_saved_model(history, _model_path(folder)).select(
        "package_id",
        "origin_city",
        "shipped_at",
        when(has_known_status(), is_delayed()).alias("delayed"),
        vector_to_array("probability")[1].alias("risk"),
    )


def _model_path(folder: str) -> str:
    return f"{folder}/delay_risk"
