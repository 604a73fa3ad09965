"""Statistical formulas as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    coalesce,
    cos,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sin,
    sqrt,
    try_divide,
    when,
)


def probability(margin: Column) -> Column:
    """Apply the logistic function to a margin. Saturates at 0 and 1 instead of overflowing."""
    return 1 / (1 + exp(-margin))


def prediction(margin: Column) -> Column:
    """Return 1 (fraud) if the margin is positive, otherwise 0."""
    return (margin > 0).cast("int")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the per-row log loss (natural log) in a numerically stable form that stays finite for any margin."""
    return greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f_beta(beta: float, tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F-beta score, which weights recall ``beta`` times as much as precision. Returns 0 if undefined."""
    beta_squared = float(beta) ** 2
    weighted_tp = (1 + beta_squared) * tp
    return divide_or_zero(weighted_tp, weighted_tp + beta_squared * fn + fp)


def student_t_cdf(t: Column, dof: Column) -> Column:
    """Compute the CDF of Student's t distribution for integer degrees of freedom.

    Sums the finite series in the angle atan(t / sqrt(dof)) given by Abramowitz and Stegun,
    Handbook of Mathematical Functions, 26.7.3 (odd) and 26.7.4 (even), from its last term backwards.
    """
    angle = atan(t / sqrt(dof))
    parity = dof % 2
    cos_squared = dof / (dof + t * t)
    series = aggregate(
        sequence(floor(dof / 2), lit(0), lit(-1)),
        lit(0.0),
        lambda acc, k: when(k == 0, acc).otherwise(
            1 + acc * cos_squared * (1 - 1 / (2 * k + parity))
        ),
    )
    scaled_series = sin(angle) * series
    central_prob = when(parity == 0, scaled_series).otherwise(
        (angle + cos(angle) * scaled_series) * 2 / math.pi
    )
    return when(
        t.isNotNull() & (dof > 0),
        least(lit(1.0), greatest(lit(0.0), (1 + central_prob) / 2)),
    )
