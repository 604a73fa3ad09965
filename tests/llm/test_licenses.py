"""License scanning finds license names at any position and matches notices despite minor rewording."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.execution import get_physical_plan
from tests.llm.corpus import ascii_lower, make_documents_df, generate_text
from txrisk.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from txrisk.llm.licenses import scan_licenses

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_license_name_positions(words: list[str]) -> list[tuple[int, str]]:
    names = [
        ("mit", ["mit", "license"]),
        ("apache", ["apache", "license"]),
        ("gpl", ["general", "public", "license"]),
    ]
    return [
        (i, label)
        for i in range(len(words))
        for label, name in names
        if words[i : i + len(name)] == name
    ]


def collect_license_findings(spark, texts: list, *templates) -> list:
    return sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts)), *templates).collect()
    )


def test_finds_every_license_name_occurrence(spark):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "licenses",
        "Apache",
        "general public",
        "GENERAL",
        "public",
    ]
    fragments += ["émit", "MİT"]
    separators = [" ", " ", "-", "_", ",\n", "", " ", "\x00"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(i % 40))
        for i in range(300)
    ]
    texts += [
        None,
        "",
        "license",
        "public license",
        f"{generate_text(150_000, 1)} MIT License",
        "mit license " * 5_000,
    ]
    for text, row in zip(texts, collect_license_findings(spark, texts), strict=True):
        words = re.findall(WORD_PATTERN, ascii_lower(text))
        matches = find_license_name_positions(words)
        assert [(phrase.start, phrase.label) for phrase in row.phrases] == matches
        assert (row.n_words, row.labels) == (
            len(words),
            sorted({label for _, label in matches}),
        )
        assert row.score == (0.5 if matches else 0)


def test_each_notice_matches_only_its_own_label(spark):
    wrapped_notices = (
        notice.text.upper().replace(", ", ",\n# ") for notice in NOTICE_TEMPLATES
    )
    comments = [
        f"{generate_text(50, 1)}\n# {text}\n{generate_text(50, 2)}"
        for text in wrapped_notices
    ]
    for notice, row in zip(
        NOTICE_TEMPLATES, collect_license_findings(spark, comments), strict=True
    ):
        assert (
            set(row.labels) - {name.label for name in NAME_TEMPLATES} == {notice.label}
            and row.score == 1
        )


def test_match_requires_aligned_words_and_key_phrases(spark):
    # Synthetic license text.
    text = (
        "alpha bravo charlie delta keep this notice echo foxtrot golf hotel no warranty"
    )
    variants = {
        text.replace("delta", "delta by Some Long Name Ltd"): True,
        text.replace("alpha", "omega"): True,
        text.replace("this", "that"): False,
        text.replace("echo", f"echo {generate_text(30, 1)}"): False,
        "keep this notice and so on too no warranty": False,
        "foxtrot charlie no warranty bravo alpha delta keep this notice": False,
    }
    rows = collect_license_findings(
        spark,
        list(variants),
        [Template("own", text, ("keep this notice", "no warranty"))],
    )
    assert [row.labels == ["own"] for row in rows] == list(variants.values())
    assert rows[0].score == 1 > rows[1].score > 0.6


def test_handles_edge_case_rows_without_python_udfs(spark):
    documents_df = make_documents_df(
        spark,
        [(1, "MIT License"), (1, "MIT License"), (1, "none"), (None, "Apache License")],
    )
    findings_df = scan_licenses(
        documents_df.withColumns(
            dict.fromkeys(["words", "label", "score", "n_words"], lit("clash"))
        )
    )
    results = sorted(
        ((row.doc_id, row.labels, len(row.phrases)) for row in findings_df.collect()),
        key=repr,
    )
    assert results == [(1, ["mit"], 1), (1, [], 0), (None, ["apache"], 1)]
    assert not any(
        operator in get_physical_plan(findings_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    assert collect_license_findings(spark, []) == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        collect_license_findings(
            spark, [], [Template("own", "some words", ("other words",))]
        )
