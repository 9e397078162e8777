"""Logistic regression on named feature columns, shared by the supervised models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round weights to this precision so that summation order during training does not affect scores.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class Classifier:
    """A fitted model applied as column expressions, which use codegen and need no ML vectors."""

    model: LogisticRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_col: str
    ) -> "Classifier":
        """Fit a model that predicts the boolean `label_col` from the numeric columns `features`.

        One low-weight example of each class is added as a prior, so fitting succeeds even when
        `examples` is empty or contains only one class.
        """
        weighted = examples.select(
            *features,
            F.col(label_col).cast("double").alias("label"),
            F.lit(1.0).alias("weight")
        )
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            *(F.lit(0.0) for _ in features), F.col("id").cast("double"), F.lit(0.01)
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
        return cls(estimator.fit(assembler.transform(weighted.union(prior))), features)

    def evidence(self, features: Sequence[str]) -> Column:
        """Return the log-odds contribution of `features`.

        Computing this before a join reduces those features to a single column.
        """
        coefficients = self.model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
        weights = dict(zip(self.features, coefficients, strict=True))
        return sum((F.col(name) * weights[name] for name in features), F.lit(0.0))

    def probability(self, weighted_sum: Column | None = None) -> Column:
        """Return the positive-class probability from the feature columns or `weighted_sum`.

        If given, `weighted_sum` must be the total `evidence` of all features.
        """
        weighted_sum = (
            self.evidence(self.features) if weighted_sum is None else weighted_sum
        )
        return 1 / (
            1 + F.exp(-round(self.model.intercept, WEIGHT_DECIMALS) - weighted_sum)
        )


def area_under_roc(df: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of the `score` column, or None if either class is missing."""
    if not df.agg(F.min(label_col) != F.max(label_col)).first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(
        df.select("score", F.col(label_col).cast("double").alias("label"))
    )
