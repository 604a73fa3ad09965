"""Detect licence names and notices with a positional index of rare words, using only native Spark expressions.

The index stores the words of each template with the highest inverse document frequency (IDF) across templates, along
with their offsets. Each index hit in a document implies a start position for the template. Hits that imply the same
start, allowing for small insertions such as a name, form a candidate match. It is accepted if the hits cover enough of
the template's weight and all key phrases appear word for word. A template's rarest key phrase word (``gate``) is a
prefilter: documents without it cannot match and skip the other lookups. Most documents thus shuffle only a word count.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from txrisk.functions.constants import constant_array
from txrisk.llm.license_templates import TEMPLATES, Template

# Matches runs of digits, letters and non-ASCII characters after A-Z is lowercased. Java matches this character class
# twice as fast as the equivalent negated class.
WORD_PATTERN = "[a-z\x80-\U0010ffff0-9]+"

# Cap the index size because it is broadcast. This allows for a few thousand licences.
MAX_POSTINGS = 100_000

_POSTING_SCHEMA = """struct<word: string, template: int, label: string, strength: double, offset: int, weight: bigint,
    total_weight: bigint, n_phrases: int, phrase_no: int, phrase: array<string>, words_before: int, gate: string>"""
_DOCUMENT_KEY = ["doc_id", "variant", "n_words"]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    n_rare_words: int = 8,
    max_drift: int = 8,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan the full text of each document for all templates.

    A match requires all key phrases and at least ``min_coverage`` of the weight of the template's ``n_rare_words``
    rarest words, shifted relative to each other by at most ``max_drift`` words. Returns one row per document:

    - ``doc_id`` and ``n_words``;
    - ``labels``: the sorted, distinct labels of the matched templates;
    - ``score``: the highest weight coverage times template strength among the matches, or 0 if there are none;
    - ``phrases``: every key phrase occurrence for templates that pass the prefilter, matched or not, as its ``start``
      (zero-based word offset), ``label`` and ``template`` index, in that order.

    Null text is treated as empty, and a null id is treated like any other id. Rows with the same id and text are
    deduplicated into one output row. Other columns are ignored, and empty input gives empty output.
    """
    postings = build_index(templates, n_rare_words)
    if len(postings) > MAX_POSTINGS:
        raise ValueError(
            f"The index would have {len(postings)} postings; scan for fewer templates at a time."
        )
    index = documents.sparkSession.range(0, 1, 1, 1).select(
        inline(constant_array(postings, _POSTING_SCHEMA))
    )
    context_radius = (
        max((len(posting.get("phrase", ())) for posting in postings), default=1) - 1
    )
    hits = _find_index_hits(documents, postings, context_radius)

    phrase_start = least(col("position"), lit(context_radius)) - col("words_before")
    phrase_matches = when(
        phrase_start >= 0,
        F.slice("context", phrase_start + 1, size("phrase")) == col("phrase"),
    )
    join_condition = (col("hit") == col("word")) & array_contains("gates", col("gate"))
    # Keep each document's first row even if it matches no posting, to preserve its word count.
    template_hits = hits.join(broadcast(index), join_condition, "left").filter(
        "template IS NOT NULL OR coalesce(hit_no, 0) = 0"
    )
    template_hits = template_hits.withColumns(
        {
            "origin": col("position") - col("offset"),
            "phrase_no": when(phrase_matches, col("phrase_no")),
        }
    )
    template_hits = (
        template_hits.drop(
            "hit_no", "hit", "word", "gate", "gates", "context", "phrase"
        )
        .distinct()
        .repartition(*_DOCUMENT_KEY)
    )

    alignment_window = (
        Window.partitionBy(*_DOCUMENT_KEY, "template")
        .orderBy("origin")
        .rangeBetween(0, max_drift)
    )
    aligned = template_hits.withColumns(
        {
            "found": collect_set(struct("offset", "weight")).over(alignment_window),
            "verified": collect_set("phrase_no").over(alignment_window),
        }
    )
    coverage = _array_sum(col("found.weight")) / col("total_weight")
    is_match = (coverage >= min_coverage) & (size("verified") == col("n_phrases"))
    phrase_occurrence = struct(
        expr("bigint(position - words_before)").alias("start"), "label", "template"
    )
    findings = aligned.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(when(is_match, col("label")))).alias("labels"),
        F.max(when(is_match, coverage * col("strength")).otherwise(0.0)).alias("score"),
        sort_array(
            collect_set(when(col("phrase_no").isNotNull(), phrase_occurrence))
        ).alias("phrases"),
    )
    return findings.drop("variant")


def build_index(templates: Sequence[Template], n_rare_words: int) -> list[dict]:
    """Build postings for each template's rarest words, plus a zero-weight posting for each key phrase's rarest word.

    Weights are inverse document frequencies scaled by 1000. Ties between equally rare words are broken by longest
    word, then earliest position.
    """
    template_words = [_tokenize(template.text) for template in templates]
    document_frequency = Counter(
        word for words in template_words for word in set(words)
    )
    weights = {
        word: round(1000 * math.log(1 + len(template_words) / count))
        for word, count in document_frequency.items()
    }

    def argsort_by_rarity(words: list[str]) -> list[int]:
        return sorted(
            range(len(words)),
            key=lambda offset: (-weights[words[offset]], -len(words[offset])),
        )

    postings = []
    for template_no, (template, words) in enumerate(zip(templates, template_words)):
        rare_offsets = argsort_by_rarity(words)[:n_rare_words]
        metadata = {
            "template": template_no,
            "label": template.label,
            "strength": float(template.strength),
            "total_weight": sum(weights[words[offset]] for offset in rare_offsets),
            "n_phrases": len(template.key_phrases),
        }
        phrase_postings = []
        for phrase_no, phrase in enumerate(map(_tokenize, template.key_phrases)):
            starts = [
                start
                for start in range(len(words))
                if phrase and words[start : start + len(phrase)] == phrase
            ]
            if not starts:
                raise ValueError(
                    f"The text of {template.label} lacks its key phrase {' '.join(phrase)!r}."
                )
            anchor = argsort_by_rarity(phrase)[0]
            phrase_posting = {
                "phrase_no": phrase_no,
                "phrase": phrase,
                "words_before": anchor,
            }
            phrase_postings.append(
                phrase_posting
                | {"word": phrase[anchor], "offset": starts[0] + anchor, "weight": 0}
            )
        if not phrase_postings:
            raise ValueError(f"The template of {template.label} needs a key phrase.")
        metadata["gate"] = max(
            (phrase_posting["word"] for phrase_posting in phrase_postings),
            key=weights.get,
        )
        word_postings = [
            {"word": words[offset], "offset": offset, "weight": weights[words[offset]]}
            for offset in rare_offsets
        ]
        postings += [
            metadata | posting for posting in (*word_postings, *phrase_postings)
        ]
    return postings


def _find_index_hits(
    documents: DataFrame, postings: list[dict], context_radius: int
) -> DataFrame:
    """Return one row per ``hit`` of an indexed word, with its ``position`` and ``context``.

    The context spans ``context_radius`` words on each side, and ``gates`` lists the prefilter words in the document.
    A document with no prefilter words produces a single row with null hit fields.
    """
    vocabulary, prefilter_words = (
        sorted({posting[field] for posting in postings}) for field in ("word", "gate")
    )
    lowercase_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = documents.select(
        "doc_id",
        xxhash64("text").alias("variant"),
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )

    def build_hit(position: Column) -> Column:
        context = F.slice(
            "words",
            greatest(position - context_radius, lit(0)) + 1,
            2 * context_radius + 1,
        )
        return struct(
            position.alias("position"),
            get("words", position).alias("hit"),
            context.alias("context"),
        )

    with_prefilter_words = tokenized.withColumn(
        "gates",
        array_distinct(F.filter("words", lambda word: word.isin(prefilter_words))),
    )
    positions = transform(
        "words",
        lambda word, position: when(word.isin(vocabulary), position).otherwise(-1),
    )
    hits = when(size("gates") > 0, transform(array_remove(positions, -1), build_hit))
    with_hits = with_prefilter_words.withColumns(
        {"n_words": size("words").cast("bigint"), "hits": hits}
    )
    exploded_hits = with_hits.select(
        *_DOCUMENT_KEY, "gates", posexplode_outer("hits").alias("hit_no", "found")
    )
    return exploded_hits.select(*_DOCUMENT_KEY, "gates", "hit_no", "found.*")


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)
