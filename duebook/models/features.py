"""Installment features built from information available before the due date.

The strongest predictor of a late payment is the customer's own history. It is target-encoded as a
mean, smoothed towards the global mean for customers with few payments. Each training installment is
excluded from its own history (leave-one-out), so features are consistent in training and inference.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import age_in_years, late_days
from duebook.functions.sql import literal, aliased_columns
from duebook.layout import INSTALLMENT_KEY
from duebook.operators.joins import salted_join
from duebook.records import installments
from duebook.sources import storage
from duebook.sources.tables import Table, store

# Smoothing weight: the global mean counts as this many payments in each customer's history.
_PRIOR_PAYMENTS = 1.5

CATEGORICAL_FEATURES = {
    "segment": "customer_segment",
    "term": "policy_term",
    "product_type": "policy_type",
    "home_region": "region",
    "due_month": "month(next_premium_dt)",
    "age_band": f"{age_in_years(on='next_premium_dt')} DIV 10",
}
NUMERIC_FEATURES = ("past_late_odds", "past_log_days", "log_premium")

# Prediction targets: whether a payment was late, and ln(1 + days late).
TARGETS = {"is_late": "CAST(late_days > 0 AS DOUBLE)", "log_days": "log1p(late_days)"}


def build_examples(records: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return installments with their row-level features and ``TARGETS``, split at ``cutoff``.

    ``learns`` flags training rows, which were both due and paid before ``cutoff``. The remaining
    rows are due on or after it.
    """
    cutoff_sql = literal(cutoff)
    attributes = [
        *(f"{expr} AS {name}" for name, expr in CATEGORICAL_FEATURES.items()),
        "log1p(greatest(premium_amt, 0)) AS log_premium",
        f"{late_days()} AS late_days",
        f"coalesce(next_premium_dt < {cutoff_sql} AND actual_premium_paid_dt < {cutoff_sql}, false) AS learns",
    ]
    cleaned_categories = {
        name: f"coalesce(lower(trim({name})), '')" for name in CATEGORICAL_FEATURES
    }
    return (
        installments(records, attributes)
        .filter(f"learns OR next_premium_dt >= {cutoff_sql}")
        .select(
            *INSTALLMENT_KEY,
            "learns",
            "late_days",
            "log_premium",
            *aliased_columns(**cleaned_categories, **TARGETS),
        )
    )


@dataclass(frozen=True)
class History:
    """Per-customer sums of the ``TARGETS``, with the total payment count and global means."""

    customers: DataFrame
    payments: int
    means: dict[str, float]

    @classmethod
    def save(cls, training_examples: DataFrame, folder: str) -> "History":
        """Aggregate the training examples and save the result to the model folder."""
        sums = aliased_columns(
            payments="count(*)", **{f"sum_{name}": f"sum({name})" for name in TARGETS}
        )
        customers = store(
            training_examples.groupBy("customer_id").agg(*sums), f"{folder}/history"
        )
        mean_exprs = (
            f"coalesce(sum(sum_{name}) / sum(payments), 0)" for name in TARGETS
        )
        payment_count, *means = customers.selectExpr(
            "coalesce(sum(payments), 0)", *mean_exprs
        ).first()
        global_stats = {"payments": payment_count, "means": dict(zip(TARGETS, means))}
        storage.write_json(
            training_examples.sparkSession, f"{folder}/book.json", global_stats
        )
        return cls(customers, **global_stats)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "History":
        """Load the history written by ``save``."""
        customers = Table(spark, f"{folder}/history").read()
        return cls(customers, **storage.read_json(spark, f"{folder}/book.json"))

    def add_features(self, examples: DataFrame) -> DataFrame:
        """Add the history-based ``NUMERIC_FEATURES``; unseen customers get the global means."""
        history_columns = aliased_columns(
            past_late=self._mean("is_late"), past_log_days=self._mean("log_days")
        )
        return (
            salted_join(examples, self.customers, ["customer_id"], INSTALLMENT_KEY)
            .select(*examples.columns, *history_columns)
            .selectExpr(
                "*", "ln((past_late + 0.01) / (1.01 - past_late)) AS past_late_odds"
            )
        )

    def _mean(self, target: str) -> str:
        leave_one_out_sum = f"coalesce(sum_{target}, 0) - IF(learns, {target}, 0)"
        leave_one_out_count = "coalesce(payments, 0) - IF(learns, 1, 0)"
        prior = _PRIOR_PAYMENTS * self.means[target]
        return f"({leave_one_out_sum} + {prior!r}D) / ({leave_one_out_count} + {_PRIOR_PAYMENTS}D)"
