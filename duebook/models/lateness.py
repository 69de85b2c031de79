"""Models that predict whether upcoming installments will be paid late, and by how many days.

Each model is saved in its own folder, along with the customer histories needed to score later
installments. ``quality.json`` holds the evaluation metrics on the held-out payments.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from duebook.functions.sql import aliased_columns
from duebook.layout import INSTALLMENT_KEY
from duebook.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    History,
    build_examples,
)
from duebook.runtime import checkpointed
from duebook.sources.storage import write_json

# Feature hashing avoids collecting a category vocabulary and handles unseen values.
_NUM_HASH_FEATURES = 512
_L2_REG_PARAM = 0.002

# Above this value, inverting the log transform would overflow a double.
_MAX_LOGARITHM = 709


@dataclass(frozen=True)
class Predictor:
    """A target column with its estimator, score expression and default for no training data."""

    target: str
    estimator: Callable[[], Estimator]
    result: Callable[[], Column]
    uninformed: float

    def train(self, train_df: DataFrame, folder: str) -> History:
        """Fit a model on the training rows from ``build_examples`` and save it to a new folder."""
        history = History.save(train_df, folder)
        if history.payments:
            stages = [
                FeatureHasher(
                    inputCols=[*CATEGORICAL_FEATURES],
                    outputCol="hashed",
                    numFeatures=_NUM_HASH_FEATURES,
                ),
                VectorAssembler(
                    inputCols=["hashed", *NUMERIC_FEATURES], outputCol="features"
                ),
                self.estimator().setLabelCol(self.target),
            ]
            Pipeline(stages=stages).fit(history.add_features(train_df)).save(
                f"{folder}/model"
            )
        return history

    def score(self, upcoming_df: DataFrame, folder: str) -> DataFrame:
        """Add ``score`` to upcoming examples, using only the artifacts saved by ``train``."""
        history = History.load(upcoming_df.sparkSession, folder)
        if not history.payments:
            return upcoming_df.withColumn("score", lit(self.uninformed))
        predictions_df = PipelineModel.load(f"{folder}/model").transform(
            history.add_features(upcoming_df)
        )
        return predictions_df.select(*upcoming_df.columns, self.result().alias("score"))


LATE_PROBABILITY = Predictor(
    target="is_late",
    estimator=lambda: LogisticRegression(
        family="binomial", regParam=_L2_REG_PARAM, maxIter=50, tol=1e-4
    ),
    result=lambda: vector_to_array("probability")[1],
    uninformed=0.5,
)

# The target is ln(1 + days), so a few very late payments do not dominate the fit.
LOG_LATE_DAYS = Predictor(
    target="log_days",
    estimator=lambda: LinearRegression(regParam=_L2_REG_PARAM, solver="normal"),
    result=lambda: expr(f"least(greatest(prediction, 0), {_MAX_LOGARITHM})"),
    uninformed=0.0,
)


def predict_late_payments(
    records: DataFrame, cutoff: datetime.date, folder: str
) -> DataFrame:
    """Return ``late_probability`` for each installment due on or after ``cutoff``."""
    scored_df, metrics = _train_and_evaluate(LATE_PROBABILITY, records, cutoff, folder)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_late"
    )
    auc = evaluator.evaluate(scored_df.dropna()) if metrics["paid_rows"] else None
    write_json(
        records.sparkSession,
        f"{folder}/quality.json",
        metrics | {"area_under_roc": auc},
    )
    return scored_df.selectExpr(
        *INSTALLMENT_KEY, "late_days > 0 AS was_late", "score AS late_probability"
    )


def predict_late_days(
    records: DataFrame, cutoff: datetime.date, folder: str
) -> DataFrame:
    """Return ``predicted_late_days`` for each installment due on or after ``cutoff``."""
    scored_df, metrics = _train_and_evaluate(LOG_LATE_DAYS, records, cutoff, folder)
    write_json(records.sparkSession, f"{folder}/quality.json", metrics)
    return scored_df.selectExpr(
        *INSTALLMENT_KEY, "late_days", "expm1(score) AS predicted_late_days"
    )


def _train_and_evaluate(
    predictor: Predictor, records: DataFrame, cutoff: datetime.date, folder: str
) -> tuple[DataFrame, dict]:
    """Return scored upcoming installments, and the model and training-mean baseline RMSE."""
    examples_df = checkpointed(build_examples(records, cutoff))
    target = predictor.target
    history = predictor.train(examples_df.filter("learns"), folder)
    upcoming_df = predictor.score(examples_df.filter("NOT learns"), folder)
    scored_df = checkpointed(
        upcoming_df.select(*INSTALLMENT_KEY, "late_days", target, "score")
    )

    metric_columns = aliased_columns(
        paid_rows=f"count({target})",
        root_mean_squared_error=f"sqrt(avg(pow(score - {target}, 2)))",
        baseline_error=f"sqrt(avg(pow({history.means[target]!r}D - {target}, 2)))",
    )
    return scored_df, {
        "learning_rows": history.payments,
        **scored_df.select(*metric_columns).first().asDict(),
    }
