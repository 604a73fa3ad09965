import pytest

from tests.compare import collect_sorted_rows
from tests.tables import version, write_parquet_file
from txrisk.models import LogisticModel, Scaler, feature_position
from txrisk.schemas import FEATURES, MODEL_VERSIONS, SCALER
from txrisk.sources.registry import ModelNotFound, Registry, create_registry
from txrisk.sources.saved_models import load_model, load_scaler, save_model, save_scaler

MODEL = LogisticModel(
    ("f_terminal_amount_ratio", "tx_amount"), (0.1 + 0.2, -1e-300), 1 / 3
)


@pytest.fixture
def registry(spark, tmp_path) -> str:
    stage_by_version = {2: "Production", 9: "Production", 10: "Staging"}
    rows = [
        version("a", version_number, stage, [], 0.0)
        for version_number, stage in stage_by_version.items()
    ]
    source_path = write_parquet_file(
        tmp_path / "versions.parquet",
        [*rows, version("b", 1, "Production", [], 0.0)],
        MODEL_VERSIONS,
    )
    create_registry(spark, str(tmp_path / "registry"), source_path)
    return str(tmp_path / "registry")


def test_resolves_version_by_number_stage_or_latest(spark, registry):
    model_registry = Registry(spark, registry)
    resolved_versions = [
        model_registry.get("a", selector).version
        for selector in ("latest", "Production", "staging", 2, "2")
    ]
    assert resolved_versions == [10, 9, 10, 2, 2]
    for name, selector in (("c", "latest"), ("a", 3), ("b", "Staging")):
        with pytest.raises(ModelNotFound):
            model_registry.get(name, selector)


def test_registration_is_idempotent_and_promotion_archives_only_same_model_production_versions(
    spark, registry
):
    assert [
        Registry(spark, registry).register("a", MODEL, "week 1").version
        for _ in range(2)
    ] == [11, 11]
    Registry(spark, registry).promote("a", 11)
    create_registry(spark, registry)

    reopened_registry = Registry(spark, registry)
    assert reopened_registry.get("a", "Production").model == MODEL
    assert collect_sorted_rows(
        reopened_registry.read().select("model_name", "model_version", "model_stage")
    ) == [
        ("a", 2, "Archived"),
        ("a", 9, "Archived"),
        ("a", 10, "Staging"),
        ("a", 11, "Production"),
        ("b", 1, "Production"),
    ]


def test_save_model_overwrites_previous_model_and_round_trips_exactly(spark, tmp_path):
    save_model(spark, LogisticModel(FEATURES, (1.0,) * 7, 0.0), str(tmp_path / "model"))
    save_model(spark, MODEL, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == MODEL


def test_load_scaler_requires_matching_feature_order(spark, tmp_path):
    scaler = Scaler(5, tuple(n / 3 for n in range(7)), tuple(n / 7 for n in range(7)))
    save_scaler(spark, scaler, str(tmp_path / "scaler"))
    assert load_scaler(spark, str(tmp_path / "scaler")) == scaler

    reversed_rows = [
        (position, name, 5, 0.0, 1.0)
        for position, name in enumerate(reversed(FEATURES), start=1)
    ]
    with pytest.raises(ValueError, match="does not hold a scaler"):
        load_scaler(
            spark, write_parquet_file(tmp_path / "other.parquet", reversed_rows, SCALER)
        )


def test_feature_names_are_case_insensitive_and_prefix_is_optional():
    assert list(
        map(
            feature_position,
            ("TX_AMOUNT", "tx_time_seconds", "f_mean_customer_TX_AMOUNT"),
        )
    ) == [0, 1, 2]
    with pytest.raises(ValueError, match="Unknown feature"):
        feature_position("age")
