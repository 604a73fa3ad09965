import pytest

from tests.compare import collect_sorted_rows
from tests.execution import get_physical_plan
from tests.tables import get_file_mtimes
from txrisk.sources.tables import replace_table, materialize_to_scratch


def test_scratch_table_is_materialized_once_and_supports_column_pruning(spark):
    materialized_df = materialize_to_scratch(
        spark.range(3).selectExpr("id", "uuid() AS drawn")
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.select("*")
    ) and "struct<id:bigint>" in get_physical_plan(materialized_df.select("id"))


def test_replace_table_overwrites_only_plain_tables_that_are_not_inputs(
    spark, tmp_path
):
    replace_table(spark.range(5), str(tmp_path / "table"))
    table_df = replace_table(spark.range(2), str(tmp_path / "table"))
    assert collect_sorted_rows(table_df) == [(0,), (1,)]

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="something other than"):
        replace_table(spark.range(2), str(tmp_path))
    with pytest.raises(ValueError, match="read from it"):
        replace_table(table_df.filter("id > 0"), str(tmp_path / "table"))
    assert get_file_mtimes(tmp_path) == mtimes_before
