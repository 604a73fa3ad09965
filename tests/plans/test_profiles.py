from collections import Counter

from tests.compare import collect_sorted_rows
from tests.tables import march_date
from txrisk import schemas
from txrisk.plans.profiles import draw_incident_table, refresh_profiles
from txrisk.queries.folder import DataFolder


def test_rerun_fully_overwrites_both_profile_tables(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    source_paths = data.paths("customer_profiles", "terminal_profiles")
    refresh_profiles(spark, *source_paths, str(tmp_path))
    customers_df = refresh_profiles(spark, *source_paths, str(tmp_path), radius=0.01)
    assert customers_df.count() == 12
    assert collect_sorted_rows(
        customers_df.filter("nb_terminals > 0").select(
            "customer_id", "available_terminals"
        )
    ) == [
        (1, [10, 11]),
        (6, [16]),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/terminals")
    ) == collect_sorted_rows(data.read("terminal_profiles"))


def test_generated_incidents_match_incident_report_schema(spark, awkward_dir, tmp_path):
    source_paths = DataFolder(spark, awkward_dir).paths(
        "customer_profiles", "terminal_profiles"
    )
    incidents_df = draw_incident_table(
        spark, *source_paths, str(tmp_path), march_date(1), march_date(2)
    )
    assert incidents_df.schema == schemas.INCIDENTS
    counts_by_type = Counter(
        (row.terminal_id is not None, row.customer_id is not None)
        for row in incidents_df.collect()
    )
    assert counts_by_type == {(True, False): 4, (False, True): 6}
