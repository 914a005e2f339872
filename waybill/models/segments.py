"""K-means customer segmentation to support pricing discussions."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from waybill.functions.money import exact_sum
from waybill.functions.shipments import (
    has_plausible_cost,
    has_plausible_weight,
    is_delayed,
)
from waybill.models import convergence
from waybill.sources.storage import checkpoint

_ACCOUNTS_PER_TASK = 200_000
_MIN_TASKS = 4


def build_account_profiles(history: DataFrame) -> DataFrame:
    """Compute each account's shipment count, average weight, average cost and delay rate."""
    valid_shipments = history.where(has_plausible_weight() & has_plausible_cost())
    shipment_count = count("*")
    return (
        valid_shipments.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            shipment_count.alias("shipments"),
            (exact_sum("weight_kg") / shipment_count).alias("avg_weight"),
            (exact_sum("shipping_cost") / shipment_count).alias("avg_cost"),
            (count_if(is_delayed()) / shipment_count).alias("delay_rate"),
        )
    )


def segment_accounts(
    history: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Return each account's profile and `segment`, numbered by ascending shipment volume.

    The four features are standardised, with the shipment count log-transformed, and the lowest-cost
    k-means run is selected. Accounts are partitioned and sorted deterministically first, so the
    runs are reproducible.
    """
    profiles = checkpoint(build_account_profiles(history))
    num_accounts, features = _standardise_features(profiles)
    if num_accounts == 0:
        return profiles.withColumn("segment", lit(0))
    partitioned = profiles.repartition(
        max(num_accounts // _ACCOUNTS_PER_TASK, _MIN_TASKS), "account_id"
    )
    features_df = checkpoint(
        partitioned.sortWithinPartitions("account_id").withColumn("features", features)
    )

    @inheritable_thread_target(history.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # Spark's block solver fails when there are fewer distinct points than clusters.
        max_iterations = convergence.MAX_ITERATIONS
        model = KMeans(
            k=num_segments, seed=seed, maxIter=max_iterations, tol=0.01, solver="row"
        ).fit(features_df)
        convergence.require_convergence(model.summary.numIter, max_iterations)
        return model

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(
            pool.map(fit, range(num_runs)), key=lambda m: m.summary.trainingCost
        )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, col("prediction")).alias("segment")
    return best_model.transform(features_df).select(*profiles.columns, segment)


def _standardise_features(profiles: DataFrame) -> tuple[int, Column]:
    """Return the account count and a vector of features scaled to zero mean and unit variance."""
    features = [log("shipments"), col("avg_weight"), col("avg_cost"), col("delay_rate")]

    # Floating-point sums are order-dependent. Round so that a constant feature has zero variance.
    moments = [struct(F.round(avg(x), 9), F.round(stddev_pop(x), 9)) for x in features]
    num_accounts, *stats = profiles.agg(count("*"), *moments).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return num_accounts, array_to_vector(array(*scaled))
