"""Cluster customers by payment behaviour for reminders and collections."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit

from duebook.functions.dates import late_days
from duebook.functions.sql import aliased_columns
from duebook.operators.numbering import add_row_numbers
from duebook.records import installments
from duebook.runtime import checkpointed, run_concurrently

_PROFILE_COLUMNS = ["payments", "late_share", "avg_late_days"]

CLUSTER_FEATURES = {
    "late_share": "late_share",
    "log_late_days": "log1p(avg_late_days)",
    "log_payments": "ln(payments)",
}

# K-means converges to a local optimum, so keep the best of several initialisations.
_NUM_INITS = 2

# Training stops once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def build_payment_profiles(records: DataFrame) -> DataFrame:
    """Return each paying customer's payment count, share of late payments and average days late."""
    paid = installments(
        records.filter("actual_premium_paid_dt IS NOT NULL"),
        [f"{late_days()} AS late_days"],
    )
    aggregations = aliased_columns(
        payments="count(*)",
        late_share="count_if(late_days > 0) / count(*)",
        avg_late_days="sum(late_days) / count(*)",
    )
    return paid.groupBy("customer_id").agg(*aggregations)


def cluster_customers(
    records: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Assign each payment profile a ``cluster`` using k-means on the scaled ``CLUSTER_FEATURES``.

    Identical profiles are deduplicated into one weighted training point. If there are at most
    ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = checkpointed(build_payment_profiles(records))
    distinct_profiles = checkpointed(
        profiles.groupBy(_PROFILE_COLUMNS).agg(*aliased_columns(weight="count(*)"))
    )
    if distinct_profiles.count() <= num_clusters:
        profile_clusters = add_row_numbers(
            distinct_profiles, _PROFILE_COLUMNS, "prediction", start=0
        )
        assigned = profiles.join(broadcast(profile_clusters), _PROFILE_COLUMNS)
    else:
        features = _scale_features(profiles)
        model = _fit_best_model(
            distinct_profiles.withColumn("features", features), num_clusters, seed
        )
        assigned = model.transform(profiles.withColumn("features", features))
    return assigned.selectExpr(*profiles.columns, "CAST(prediction AS INT) AS cluster")


def compute_cluster_means(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and the means of its raw metrics and unscaled features."""
    metrics = {
        "payments": "payments",
        "avg_late_days": "avg_late_days",
        **CLUSTER_FEATURES,
    }
    return clustered.groupBy("cluster").agg(
        *aliased_columns(
            customers="count(*)",
            **{name: f"avg({expr})" for name, expr in metrics.items()},
        )
    )


def _fit_best_model(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    # Use one init step per additional centroid, so a few outliers cannot leave a cluster unseeded.
    kmeans = partial(
        KMeans,
        k=num_clusters,
        initSteps=num_clusters - 1,
        weightCol="weight",
        maxIter=50,
        tol=_TOLERANCE,
    )
    estimators = [kmeans(seed=seed + i) for i in range(_NUM_INITS)]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _scale_features(profiles: DataFrame) -> Column:
    """Return a vector of features scaled to mean 0 and variance 1; constant features become 0."""
    moments = profiles.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}))"
            for expr in CLUSTER_FEATURES.values()
        )
    ).first()
    scaled = (
        (F.expr(expr) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for expr, (mean, stddev) in zip(CLUSTER_FEATURES.values(), moments)
    )
    return array_to_vector(array(*scaled))
