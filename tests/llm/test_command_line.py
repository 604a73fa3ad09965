"""Tests that the CLI writes query results."""

import pytest

from txrisk.llm import __main__ as command_line


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        ("document-sketches", "documents", "doc_id"),
        ("formatted-conversations", "conversations", "conv_id"),
    ],
)
def test_output_ids_match_input_ids(
    spark, sample_dir, tmp_path, monkeypatch, query, table, key
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main([query, sample_dir, str(tmp_path / "out")])
    output_df, input_df = (
        spark.read.parquet(path)
        for path in (str(tmp_path / "out"), f"{sample_dir}/{table}.parquet")
    )
    assert set(output_df.select(key).collect()) == set(input_df.select(key).collect())
