"""Sampling and splits that are deterministic for a given seed, regardless of row order, partitioning or recomputation.

``key_cols`` must uniquely identify a row; the random draws are hashes of these columns.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from txrisk.functions.draws import (
    DEFAULT_SEED,
    to_unit_interval,
    random_sort_key,
    uniform_draw,
)
from txrisk.operators.lookups import DEFAULT_BROADCAST_ROWS, Lookup, join_lookups

TRAIN_FRACTIONS = {0: 0.7, 1: 0.7}
TEST_FRACTION = Fraction(3, 10)
HOLDOUT_DAYS = 3


def sample_approx(
    df: DataFrame, size: int, key_cols: Sequence[str | Column], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a Bernoulli sample with an expected row count of ``size``."""
    return df.filter(
        uniform_draw(seed, "sample", *key_cols) < size / max(df.count(), 1)
    )


def flag_stratified_sample(
    df: DataFrame,
    label_col: str,
    fractions: Mapping[int, float],
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``sampled`` flag, true with the per-class probability in ``fractions``. Rows of unlisted classes are dropped."""
    class_fraction = coalesce(
        *(
            when(col(label_col) == label, fraction)
            for label, fraction in fractions.items()
        )
    )
    eligible = df.filter(col(label_col).isin(*fractions))
    return eligible.withColumn(
        "sampled", uniform_draw(seed, "stratified", *key_cols) < class_fraction
    )


def split_stratified(
    df: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled rows with ``split`` set to 'train' with probability 0.7, otherwise 'test'."""
    flagged = flag_stratified_sample(df, "tx_fraud", TRAIN_FRACTIONS, key_cols, seed)
    return flagged.withColumn("split", expr("if(sampled, 'train', 'test')")).drop(
        "sampled"
    )


def split_stratified_exact(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the labelled rows with ``split`` set to 'test' for exactly ``test_fraction`` of each class, rounded half up."""
    flagged = flag_exact_fraction(
        df.filter("tx_fraud IN (0, 1)"),
        "tx_fraud",
        key_cols,
        test_fraction,
        seed,
        half_up=True,
    )
    return flagged.withColumn("split", expr("if(picked, 'test', 'train')")).drop(
        "picked"
    )


def flag_exact_fraction(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    fraction: Fraction,
    seed: int = DEFAULT_SEED,
    half_up: bool = False,
) -> DataFrame:
    """Add a ``picked`` flag, true for exactly ``fraction`` of each group, rounded down or half up.

    ``df`` is scanned three times and never shuffled. Rows with a null ``group_col`` are never selected.
    """
    with_sort_key = df.withColumn(
        "ticket", random_sort_key(seed, "share", group_col, *key_cols)
    )
    cutoffs = _build_group_lookup(
        compute_sampling_cutoffs(
            with_sort_key.select(group_col, "ticket"), group_col, fraction, half_up
        ),
        group_col,
    )
    return join_lookups(with_sort_key, cutoffs).selectExpr(
        *df.columns, "coalesce(ticket <= cutoff, false) AS picked"
    )


def compute_sampling_cutoffs(
    sort_keys: DataFrame, group_col: str, fraction: Fraction, half_up: bool = False
) -> DataFrame:
    """Compute each group's inclusive ``cutoff`` that selects exactly ``fraction`` of its random sort keys (``ticket``).

    Groups with a sample size of zero are omitted.

    No group is fully sorted. Among n uniform draws, the k-th smallest lies within 5 / sqrt(n) of k / n,
    except with probability below 1e-20 (Hoeffding). Draws below that interval are only counted, and just the
    10 sqrt(n) inside it are ranked (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    If the cutoff falls outside the interval, the job fails instead of selecting the wrong number of rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}.")
    quota_expr = f"(2 * count(*) * {fraction.numerator} + {fraction.denominator * half_up}) DIV {2 * fraction.denominator}"
    group_sizes = sort_keys.groupBy(group_col).agg(
        expr("count(*) AS size"), expr(f"{quota_expr} AS quota")
    )
    quotas = _build_group_lookup(
        group_sizes.filter(f"{group_col} IS NOT NULL AND quota > 0"), group_col
    )

    tolerance_expr = "(5 * sqrt(size) + 1)"
    error_expr = f"raise_error('No exact share exists; do the rows of each {group_col} have distinct keys?')"
    return (
        join_lookups(sort_keys, quotas)
        .withColumn("excess", to_unit_interval("ticket") * col("size") - col("quota"))
        .filter(f"excess <= {tolerance_expr}")
        .groupBy(
            group_col,
            "quota",
            expr(f"CASE WHEN excess >= -{tolerance_expr} THEN ticket END AS candidate"),
        )
        .count()
        .withColumn(
            "place",
            expr(
                f"sum(count) OVER (PARTITION BY {group_col} ORDER BY candidate NULLS FIRST)"
            ),
        )
        .groupBy(group_col)
        .agg(
            expr(
                f"coalesce(max(candidate) FILTER (WHERE place = quota), {error_expr}) AS cutoff"
            )
        )
    )


def _build_group_lookup(table: DataFrame, group_col: str) -> Lookup:
    """Build a lookup with one row per group. Date keys skip the count, as the broadcast limit covers about 2,700 years."""
    return Lookup.of(
        table,
        group_col,
        at_most=(
            DEFAULT_BROADCAST_ROWS if dict(table.dtypes)[group_col] == "date" else None
        ),
    )


def sample_per_day(
    entities: DataFrame,
    id_col: str,
    first_day: date,
    last_day: date,
    per_day: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``per_day`` of the unique ids independently for each day, returning ``start_date``, ``slot``, ``entity_id``.

    The ids with each day's lowest draws are selected. Draws are filtered before the shuffle: 2 * per_day + 100 are
    expected below the threshold, so the probability of keeping fewer than ``per_day`` is below 1e-21 (Chernoff).
    """
    if last_day < first_day:
        raise ValueError(
            f"The last day, {last_day}, lies before the first, {first_day}."
        )
    threshold = (2 * per_day + 100) / max(entities.count(), 1)
    dates = explode(sequence(lit(first_day), lit(last_day))).alias("start_date")
    day_window = Window.partitionBy("start_date")
    return (
        entities.select(col(id_col).alias("entity_id"), dates)
        .withColumn("draw", uniform_draw(seed, id_col, "start_date", "entity_id"))
        .filter(col("draw") < threshold)
        .withColumn("place", row_number().over(day_window.orderBy("draw", "entity_id")))
        .filter(col("place") <= per_day)
        .select(
            "start_date",
            row_number().over(day_window.orderBy("entity_id")).alias("slot"),
            "entity_id",
        )
    )


def in_last_days(max_date: date | None, days: int = HOLDOUT_DAYS) -> Column:
    """Return whether ``tx_date`` is within the ``days`` calendar days ending on ``max_date``, the table's latest date."""
    return col("tx_date") > max_date - timedelta(days) if max_date else lit(False)


def distinct_except_training(
    df: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Return the distinct values of ``columns`` that appear in no training row, using null-safe equality.

    Computes ``all EXCEPT training`` as a single aggregation, which deduplicates before the shuffle and avoids a join.
    """
    in_training = bool_or(coalesce(is_training, lit(False))).alias("_in_training")
    return (
        df.groupBy(*columns)
        .agg(in_training)
        .filter("NOT _in_training")
        .drop("_in_training")
    )
