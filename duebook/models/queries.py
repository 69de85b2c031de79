"""Queries that train a model on a data folder's master and save it to a new working folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.models import behaviour, lateness
from duebook.runtime import new_work_folder
from duebook.sources.inputs import policy_records
from duebook.sources.tables import store

CUTOFF = datetime.date(2024, 7, 1)


def late_payment_model(
    spark: SparkSession, data_dir: str, as_of: datetime.date = CUTOFF
) -> DataFrame:
    """Predict the late payment probability of each installment due on or after ``as_of``."""
    folder = new_work_folder(spark, "late_payment_model")
    return lateness.predict_late_payments(
        policy_records(spark, data_dir), as_of, folder
    )


def delay_days_model(
    spark: SparkSession, data_dir: str, as_of: datetime.date = CUTOFF
) -> DataFrame:
    """Predict the payment delay in days of each installment due on or after ``as_of``."""
    folder = new_work_folder(spark, "delay_days_model")
    return lateness.predict_late_days(policy_records(spark, data_dir), as_of, folder)


def customer_payment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four clusters by payment behaviour and store the cluster means."""
    clustered_df = behaviour.cluster_customers(policy_records(spark, data_dir))
    store(
        behaviour.compute_cluster_means(clustered_df),
        new_work_folder(spark, "payment_clusters"),
    )
    return clustered_df
