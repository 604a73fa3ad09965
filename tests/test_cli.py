import inspect
from datetime import date

import pytest

from txrisk import cli
from txrisk.operators.features import TerminalCount
from txrisk.queries.catalog import QUERIES


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_required_parameter_has_an_option(job, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    usage = capsys.readouterr().out
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        assert (
            parameter.default is not parameter.empty
            or f"--{name.replace('_', '-')} " in usage
        )


def test_options_are_converted_to_parameter_types():
    command = "--conf a.b=c=d build-features --store s --features f --rejects r --after 2024-02-15 --terminal-count legacy"
    options = cli.build_parser().parse_args(command.split())
    assert (options.after, options.until, options.terminal_count) == (
        date(2024, 2, 15),
        None,
        TerminalCount.LEGACY,
    )
    assert options.conf == [("a.b", "c=d")]


def test_prints_job_result(run, awkward_dir, capsys):
    run(
        f"pending-window --store {awkward_dir}/card_transactions.parquet --as-of 2024-03-14"
    )
    assert "2024, 2, 29" in capsys.readouterr().out


def test_drain_waits_for_stream_termination(spark, run, awkward_dir, tmp_path):
    run(
        f"""score-vector-stream --questions log:{awkward_dir}/feature_messages.parquet --answers {tmp_path}/answers
            --registry {awkward_dir}/model_versions.parquet --checkpoint {tmp_path}/checkpoint --drain"""
    )
    assert (
        spark.read.parquet(f"{tmp_path}/answers").count() == 59
        and not spark.streams.active
    )


def test_runs_query_by_name(spark, run, awkward_dir, tmp_path):
    assert all(
        list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
        for query in QUERIES.values()
    )
    run(
        f"run-query --name preview_rows --data-dir {awkward_dir} --output {tmp_path}/preview"
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 10
    with pytest.raises(ValueError, match="preview_rows"):
        run(f"run-query --name preview --data-dir {awkward_dir}")
