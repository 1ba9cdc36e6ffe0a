"""Ordinary least squares: pooled across stocks, walk-forward by month, and per stock.

A least squares fit needs only the cross-product sums of its variables. Spark aggregates them in
one pass, leaving the normal equations, with one equation per feature. Unlike an iterative solver,
this detects when the fit is not unique, and sums from different months can simply be added.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    trunc,
    when,
)

from marketspark.functions.prices import UNITS_PER_PRICE
from marketspark.functions.times import from_date_key
from marketspark.models.features import PRICE_FEATURES, filter_positive_closes
from marketspark.operators.forecasts import BASELINE_NAME
from marketspark.operators.indicators import stock_history_window
from marketspark.session import create_small_df

LINEAR_NAME = "linear_regression"
MIN_STOCK_PAIRS = 10

# Variables scaled to unit norm are treated as collinear if an eigenvalue is below rounding noise.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """next_return = intercept + the weighted sum of the features."""

    name: str
    intercept: float
    weights: dict[str, float]

    @property
    def settings(self) -> dict:
        return {"features": list(self.weights), "penalty": 0}

    def predict(self, samples: DataFrame, column: str) -> DataFrame:
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return samples.withColumn(column, sum(terms, lit(self.intercept)))

    def save(self) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, document: dict) -> "LinearModel":
        return cls(**document)


# Mean-reversion baseline: predicts that the close reverts to its moving average.
BASELINE_MODEL = LinearModel(BASELINE_NAME, 0.0, {"ma_gap": 1.0})


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (cross-product sums) of (1, *features, next_return) over a set of samples."""

    features: Sequence[str]
    sums: np.ndarray

    @staticmethod
    def aggregate(features: Sequence[str]) -> Column:
        """Build the aggregate expression for the upper triangle that `Moments.of` expects."""
        pairs = combinations_with_replacement(["1D", *features, "next_return"], 2)
        return array(*(expr(f"coalesce(sum({a} * {b}), 0)") for a, b in pairs))

    @classmethod
    def of(
        cls, features: Sequence[str], upper_triangle: Sequence[float] | float
    ) -> "Moments":
        sums = np.zeros((len(features) + 2,) * 2)
        sums[np.triu_indices_from(sums)] = upper_triangle
        return cls(features, sums + np.triu(sums, 1).T)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.features, self.sums + other.sums)

    @property
    def count(self) -> int:
        return int(self.sums[0, 0])

    def mean_model(self) -> LinearModel:
        """Return an intercept-only model that predicts the mean return, or 0 without samples."""
        return LinearModel(
            LINEAR_NAME, float(self.sums[0, -1] / max(self.count, 1)), {}
        )

    def least_squares(self) -> LinearModel | None:
        """Return the least squares fit with an intercept, or None if it is not unique."""
        xtx, xty = self.sums[:-1, :-1], self.sums[:-1, -1]
        norms = np.sqrt(np.diag(xtx))
        if not norms.all():
            return None
        scaled = xtx / np.outer(norms, norms)
        if np.linalg.eigvalsh(scaled)[0] < _COLLINEARITY_TOLERANCE:
            return None
        intercept, *weights = (np.linalg.solve(scaled, xty / norms) / norms).tolist()
        return LinearModel(LINEAR_NAME, intercept, dict(zip(self.features, weights)))

    def rmse(self, model: LinearModel) -> float:
        """Return the root mean squared error of `model` on these samples."""
        coefs = np.array(
            [model.intercept, *(model.weights.get(f, 0) for f in self.features), -1]
        )
        return float(np.sqrt(max(coefs @ self.sums @ coefs, 0) / self.count))


def fit_linear(
    samples: DataFrame, features: Sequence[str] = PRICE_FEATURES
) -> LinearModel:
    """Regress `next_return` on `features`, falling back to its mean if the fit is not unique."""
    moments = Moments.of(features, samples.agg(Moments.aggregate(features)).first()[0])
    return moments.least_squares() or moments.mean_model()


def evaluate_walk_forward(samples: DataFrame) -> DataFrame:
    """Report each month's RMSE for a model fitted on all earlier months and for the baseline."""
    month_start = trunc(from_date_key(col("next_date_id")), "month")
    by_month = samples.filter(isnotnull("next_return")).groupBy(month_start)
    train_moments = Moments.of(PRICE_FEATURES, 0.0)
    results = []
    for month, sums in sorted(
        by_month.agg(Moments.aggregate(PRICE_FEATURES)).collect()
    ):
        test_moments = Moments.of(PRICE_FEATURES, sums)
        if model := train_moments.least_squares():
            errors = test_moments.rmse(model), test_moments.rmse(BASELINE_MODEL)
            results.append((month, train_moments.count, test_moments.count, *errors))
        train_moments += test_moments
    return create_small_df(
        samples.sparkSession,
        results,
        """month_start date, train_rows bigint, test_rows bigint, model_rmse double,
        baseline_rmse double""",
    )


def fit_per_stock(daily: DataFrame, min_pairs: int = MIN_STOCK_PAIRS) -> DataFrame:
    """Fit an AR(1) model to each stock's returns and predict the stock's next close."""
    window = stock_history_window()
    close = col("close")
    returns = filter_positive_closes(daily).withColumns(
        {
            "this_return": close / lag(close).over(window) - 1,
            "next_return": lead(close).over(window) / close - 1,
        }
    )
    paired_return = when(isnotnull("next_return"), col("this_return"))
    fits = returns.groupBy("stock_id").agg(
        F.count(paired_return).alias("pair_count"),
        (F.min(paired_return) < F.max(paired_return)).alias("varies"),
        regr_intercept("next_return", "this_return").alias("intercept"),
        regr_slope("next_return", "this_return").alias("slope"),
        (max_by(close, "date_id") / UNITS_PER_PRICE).alias("last_close"),
        max_by("this_return", "date_id").alias("last_return"),
    )
    predicted_return = col("intercept") + col("slope") * col("last_return")
    return fits.filter((col("pair_count") >= min_pairs) & col("varies")).select(
        "stock_id",
        "pair_count",
        "intercept",
        "slope",
        (col("last_close") * (1 + predicted_return)).alias("predicted_close"),
    )
