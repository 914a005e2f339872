"""Features for Spark ML linear models, built from shipment data available at hand-over.

Cities, accounts and weekdays are target-encoded. Each value is replaced by its effect: the
difference between its mean label and the global mean, shrunk towards zero for rare values. Effects
are computed in one aggregation and joined as a lookup table, so they scale to the number of
customers while the regression has only a few coefficients. Null and unseen values encode as zero.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    dayofweek,
    lit,
    when,
    zeroifnull,
)

from waybill.functions import shipments
from waybill.models.convergence import require_convergence
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

# An effect is `surplus / support`, where `surplus` is the sum of label residuals from the global
# mean and `support` is the example count plus the shrinkage term.
_EFFECT_SCHEMA = "value string, support bigint, surplus double, category string"

# Approximate centres and scales for standardisation. Implausible values are imputed as the centre.
_USUAL_KG, _KG_SCALE = 8.0, 10.0
_USUAL_EXTRA, _EXTRA_SCALE = 45.0, 25.0

_RIDGE_PENALTY = 1e-5


def fit_and_save(
    examples: DataFrame,
    estimator: Estimator,
    prior_labels: list[float],
    shrink: int,
    path: str,
) -> None:
    """Fit a linear model to history rows with a `label` column and save it to a new path.

    `shrink` is the smoothing strength: a value with that many examples gets half its observed
    effect. One row with null features is added per label in `prior_labels`, so the fit is defined
    even for empty input.
    """
    categorical = _categorical_features()
    numeric = _numeric_features()
    priors = examples.sparkSession.tvf.explode(lit(prior_labels)).toDF("label")
    features_df = examples.withColumns(categorical | numeric).select(
        "label", *categorical, *numeric
    )
    training_df = snapshot(features_df.unionByName(priors, allowMissingColumns=True))

    residual = col("label") - training_df.agg(avg("label")).first()[0]
    (
        training_df.unpivot("label", list(categorical), "category", "value")
        .dropna()
        .groupBy("category", "value")
        .agg((count("*") + shrink).alias("support"), F.sum(residual).alias("surplus"))
        .write.partitionBy("category")
        .parquet(f"{path}/effects")
    )

    # Use leave-one-out encoding to prevent target leakage.
    effect = (col("surplus") - residual) / (col("support") - 1)
    ridge_params = {
        estimator.regParam: _RIDGE_PENALTY,
        estimator.standardization: False,
    }
    model = Pipeline(stages=[estimator.copy(ridge_params)]).fit(
        _with_features(training_df, path, effect)
    )
    require_convergence(model.stages[0].summary.totalIterations, estimator.getMaxIter())
    model.save(f"{path}/weights")


def score_with_saved_model(history: DataFrame, path: str) -> DataFrame:
    """Score history rows with the model saved at `path`, appending its output columns."""
    effect = col("surplus") / col("support")
    features_df = _with_features(
        history.withColumns(_categorical_features() | _numeric_features()), path, effect
    )
    return PipelineModel.load(f"{path}/weights").transform(features_df)


def _with_features(df: DataFrame, path: str, effect: Column) -> DataFrame:
    effects = df.sparkSession.read.schema(_EFFECT_SCHEMA).parquet(f"{path}/effects")
    for name in _categorical_features():
        lookup = effects.where(col("category") == name).withColumnRenamed("value", name)
        joined = lookup_join(df, lookup.drop("category"), [name], "left")
        df = joined.withColumn(name, effect).drop("support", "surplus")
    feature_cols = [
        zeroifnull(name) for name in _categorical_features() | _numeric_features()
    ]
    return df.withColumn("features", array_to_vector(array(*feature_cols)))


def _categorical_features() -> dict[str, Column]:
    return {
        "from_city": col("origin_city"),
        "to_city": col("destination_city"),
        "city_to_region": concat("origin_city", lit(">"), "region"),
        "weekday": dayofweek(col("shipped_at").cast("date")).cast("string"),
        "payer": col("account_id").cast("string"),
    }


def _numeric_features() -> dict[str, Column]:
    has_weight = shipments.has_plausible_weight()
    has_weight_and_cost = has_weight & shipments.has_plausible_cost()
    extra_charge = shipments.extra_charge_units() / shipments.EXTRA_CHARGE_SCALE
    return {
        "heaviness": when(has_weight, (col("weight_kg") - _USUAL_KG) / _KG_SCALE),
        "dearness": when(
            has_weight_and_cost, (extra_charge - _USUAL_EXTRA) / _EXTRA_SCALE
        ),
    }
