"""The success model: an MLlib pipeline with feature scaling and logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from filmhouse.prediction.features import FEATURES, HAS_FEATURES

THRESHOLD = 0.5
REGULARIZATION = 0.001
TOLERANCE = 1e-4


def _signed_log1p(column: str) -> str:
    return f"sign({column}) * log1p(abs({column}))"


# Log-transform popularity, runtime and budget because they span orders of magnitude. Zero usually means
# "missing", hence the indicator columns. Every input stays finite, even for extreme request values.
_INPUT_EXPRESSIONS = {
    "_log_popularity": _signed_log1p("popularity"),
    "_vote": "least(greatest(vote_average, 0), 10)",
    "_log_runtime": _signed_log1p("runtime"),
    "_log_budget": _signed_log1p("budget"),
    "_no_vote": "double(vote_average = 0)",
    "_no_runtime": "double(runtime = 0)",
    "_no_budget": "double(budget = 0)",
}


def predicted_class(probability: str) -> str:
    """Return a SQL expression that is 1 if ``probability`` exceeds ``THRESHOLD``, else 0."""
    return f"int({probability} > {THRESHOLD}D)"


class SuccessModel:
    """Predicts a movie's probability of success from its ``FEATURES``."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self.pipeline = pipeline

    @classmethod
    def fit(cls, train_df: DataFrame) -> SuccessModel:
        """Fit the model on rows that have all features and a ``success`` label."""
        if train_df.isEmpty():
            raise ValueError("There are no labelled movies to learn from.")
        inputs_sql = ", ".join(
            f"coalesce({expr}, 0) AS {name}"
            for name, expr in _INPUT_EXPRESSIONS.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {inputs_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(_INPUT_EXPRESSIONS), outputCol="_inputs"),
            StandardScaler(inputCol="_inputs", outputCol="_scaled", withMean=True),
            LogisticRegression(
                featuresCol="_scaled",
                probabilityCol="_probabilities",
                rawPredictionCol="_margins",
                predictionCol="_class",
                family="binomial",
                regParam=REGULARIZATION,
                tol=TOLERANCE,
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                train_df.selectExpr(*FEATURES, "double(success) AS label")
            )
        )

    @classmethod
    def load(cls, path: str) -> SuccessModel:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the pipeline, including the feature order, scaler and classifier, to a new directory."""
        self.pipeline.save(path)

    def score(self, df: DataFrame, output_col: str = "p_success") -> DataFrame:
        """Add the probability of success as ``output_col``, null if any feature is null. Requires no shuffle."""
        probability = when(
            F.expr(HAS_FEATURES), vector_to_array(col("_probabilities"))[1]
        )
        return (
            self.pipeline.transform(df)
            .withColumn(output_col, probability)
            .selectExpr(*df.columns, output_col)
        )
