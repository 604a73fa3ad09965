"""Fitted models: a feature scaler and a logistic regression. Both are applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

from txrisk.schemas import FEATURES


def feature_position(name: str) -> int:
    """Return the index of a model input in ``FEATURES``. The ``f_`` prefix is optional."""
    for candidate in (name, f"f_{name}"):
        if candidate.lower() in FEATURES:
            return FEATURES.index(candidate.lower())
    raise ValueError(
        f"Unknown feature {name!r}; the features are {', '.join(FEATURES)}."
    )


@dataclass(frozen=True)
class Scaler:
    """Mean and sample standard deviation of each feature, in ``FEATURES`` order; ``None`` if fitted on no rows."""

    n_rows: int
    means: tuple[float | None, ...]
    stddevs: tuple[float | None, ...]

    def scaled_vector(self) -> Column:
        """Return the standardised features as one array column. Zero-variance features become 0."""
        if not self.n_rows:
            raise ValueError(
                "The scaler was fitted to no rows, so it cannot standardise any."
            )
        scaled_columns = (
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(
                FEATURES, self.means, self.stddevs, strict=True
            )
        )
        return array(*scaled_columns)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression over some or all of the features, listed in any order."""

    feature_names: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def margin(self, features: Sequence[Column]) -> Column:
        """Return the log-odds of fraud. Inputs are selected from ``features``, which must be in ``FEATURES`` order."""
        inputs = (features[feature_position(name)] for name in self.feature_names)
        terms = (
            value * weight
            for value, weight in zip(inputs, self.coefficients, strict=True)
        )
        return sum(terms, lit(0.0)) + self.intercept

    def for_unscaled_inputs(
        self, means: Sequence[float], stddevs: Sequence[float]
    ) -> "LogisticModel":
        """Return a model that produces the same margin on raw inputs as this one does on standardised inputs."""
        weights = tuple(
            weight / stddev if stddev else 0.0
            for weight, stddev in zip(self.coefficients, stddevs, strict=True)
        )
        intercept_shift = sum(
            weight * mean for weight, mean in zip(weights, means, strict=True)
        )
        return LogisticModel(
            self.feature_names, weights, self.intercept - intercept_shift
        )
