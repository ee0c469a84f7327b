"""Linear and logistic models, fitted by Spark ML and applied as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, var_pop

from martwright.sources.lake import StoredTable
from martwright.sources.scratch import materialize, create_small_df

# Minimal L2 regularisation to keep the fit solvable with constant or collinear features.
RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class LinearModel:
    """A linear model over named numeric columns. A ``logistic`` model predicts a probability."""

    intercept: float
    weights: dict[str, float]
    logistic: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        logistic: bool = False,
    ) -> "LinearModel":
        """Fit by least squares in a few passes, without sampling. Columns must be non-null.

        Regularisation is stronger for smaller datasets. Falls back to an intercept-only model only
        if the input is empty or the label is constant.
        """
        training_df = materialize(
            df.select(*feature_cols, label.cast("double").alias("label"))
        )
        label_stats = training_df.agg(F.count("*"), F.sum("label"), var_pop("label"))
        count, label_sum, label_variance = label_stats.first()
        if not label_variance:
            label_sum = label_sum or 0.0
            if logistic:
                return cls(
                    math.log((label_sum + 0.5) / (count - label_sum + 0.5)),
                    {},
                    logistic,
                )
            return cls(label_sum / max(count, 1), {}, logistic)
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        family = "binomial" if logistic else "gaussian"
        reg_param = RIDGE_PENALTY + 1 / count
        regression = GeneralizedLinearRegression(
            family=family, regParam=reg_param, tol=1e-4
        )
        model = regression.fit(assembler.transform(training_df))
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients))),
            logistic,
        )

    def predict(self) -> Column:
        terms = [col(name) * weight for name, weight in self.weights.items()]
        score = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-score)) if self.logistic else score

    def store(self, table: StoredTable) -> None:
        schema = "intercept double, features array<string>, weights array<double>, logistic boolean"
        row = (
            self.intercept,
            list(self.weights),
            list(self.weights.values()),
            self.logistic,
        )
        table.replace(create_small_df(table.spark, [row], schema))

    @classmethod
    def load(cls, table: StoredTable) -> "LinearModel":
        row = table.read().first()
        return cls(row.intercept, dict(zip(row.features, row.weights)), row.logistic)
