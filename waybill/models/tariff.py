"""Effective tariff estimation per region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from waybill.functions.shipments import has_plausible_cost, has_plausible_weight


def fit_effective_tariffs(history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of cost on weight per region, using plausible shipments.

    The coefficients are null unless there are at least two distinct weights. `r_squared` also
    requires at least two distinct costs.
    """
    weight = col("weight_kg")
    cost = col("shipping_cost")
    covariance = when(F.min(weight) < F.max(weight), covar_pop(weight, cost))
    slope = try_divide(covariance, var_pop(weight))
    r_squared = try_divide(slope * covariance, var_pop(cost))
    return (
        history.where(
            col("region").isNotNull() & has_plausible_weight() & has_plausible_cost()
        )
        .groupBy("region")
        .agg(
            count("*").alias("shipments"),
            (avg(cost) - slope * avg(weight)).alias("base_fee"),
            slope.alias("per_kg"),
            when(F.min(cost) < F.max(cost), r_squared).alias("r_squared"),
        )
    )
