from collections import Counter
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_binomial, collect_sorted_rows
from tests.tables import frame, march_date
from txrisk.operators import sampling


def test_exact_fraction_rounds_down_or_half_up_across_group_sizes(spark):
    group_sizes = {
        group: size for group, size in enumerate([1, 2, 3, 4, 5, 15, 101, 20_000])
    }
    rows = [
        (group, row_id) for group, size in group_sizes.items() for row_id in range(size)
    ]
    df = frame(
        spark, rows + [(None, row_id) for row_id in range(9)], "grp int, id long"
    )

    def count_sampled(fraction: Fraction, half_up: bool = False) -> Counter:
        flagged_df = sampling.flag_exact_fraction(
            df, "grp", ["id"], fraction, half_up=half_up
        )
        return Counter(
            dict(flagged_df.where("picked").groupBy("grp").count().collect())
        )

    assert count_sampled(Fraction(1, 3)) == Counter(
        {group: size // 3 for group, size in group_sizes.items()}
    )
    assert count_sampled(Fraction(3, 10), True) == Counter(
        {group: (3 * size + 5) // 10 for group, size in group_sizes.items()}
    )
    assert count_sampled(Fraction(1)) == Counter(group_sizes)
    assert count_sampled(Fraction(0)) == Counter()


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(0, 3_000, numPartitions=1).selectExpr("id", "0 AS grp")

    def get_sampled_ids(input_df, seed: int) -> set[int]:
        flagged_df = sampling.flag_exact_fraction(
            input_df, "grp", ["id"], Fraction(1, 3), seed
        )
        return {row.id for row in flagged_df.where("picked").collect()}

    baseline_ids = get_sampled_ids(df, 1)
    assert (
        get_sampled_ids(df.orderBy("id", ascending=False).repartition(5), 1)
        == baseline_ids
    )
    assert_binomial(len(baseline_ids & get_sampled_ids(df, 2)), 1_000, 1 / 3)
    assert_binomial(sum(row_id < 1_000 for row_id in baseline_ids), 1_000, 1 / 3)


def test_exact_fraction_raises_on_duplicate_keys(spark):
    duplicates_df = spark.range(30).selectExpr("0 AS grp", "1 AS id")
    with pytest.raises(SparkRuntimeException, match="distinct keys"):
        sampling.flag_exact_fraction(duplicates_df, "grp", ["id"], Fraction(1, 3))


def test_stratified_sample_uses_per_class_probabilities(spark):
    df = spark.range(9_000).selectExpr("id", "nullif(id % 3, 2) AS label")
    flagged_df = sampling.flag_stratified_sample(df, "label", {0: 0.1, 1: 1.0}, ["id"])
    counts = Counter((row.label, row.sampled) for row in flagged_df.collect())
    assert counts.total() == 6_000 and counts[1, True] == 3_000
    assert_binomial(counts[0, True], 3_000, 0.1)


def test_daily_samples_are_distinct_ordered_and_uniform(spark):
    samples_pdf = sampling.sample_per_day(
        spark.range(1_000), "id", march_date(1), march_date(600), per_day=3
    ).toPandas()
    for _, day_pdf in samples_pdf.sort_values("entity_id").groupby("start_date"):
        assert list(day_pdf.slot) == [1, 2, 3] and day_pdf.entity_id.is_unique
    assert len(samples_pdf) == 1_800
    for count in (samples_pdf.entity_id // 100).value_counts():
        assert_binomial(count, 1_800, 0.1)


def test_daily_sample_returns_all_ids_when_fewer_than_requested(spark):
    assert collect_sorted_rows(
        sampling.sample_per_day(spark.range(2), "id", march_date(1), march_date(1), 3)
    ) == [(march_date(1), 1, 0), (march_date(1), 2, 1)]
