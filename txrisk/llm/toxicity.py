"""Toxicity classification by multiple-instance learning: sentence scores are learned from document-level labels.

A logistic model assigns each sentence a probability from its words and their stems. A document is toxic if any sentence
is, so its probability is their noisy-or, ``1 - prod(1 - p)``. Fitting this to the labels concentrates weight on the
features that toxic documents share, which also identifies the offending sentences. Weights are non-negative, so adding
harmless text can never mask toxic content.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    octet_length,
    when,
    xxhash64,
)

from txrisk.llm.batches import (
    apply_in_slices,
    lengths_to_offsets,
    make_list_array,
    make_struct_array,
    unpack_list_array,
)
from txrisk.llm.stages import checkpoint_and_release_shuffles
from txrisk.llm.words import buffer_to_array, hash_spans, split_words, texts_to_buffer

MAX_FEATURES = 50_000

_ASSESSMENT_SCHEMA = """struct<score: double, n_sentences: bigint,
    offending: array<struct<start: bigint, length: bigint, score: double>>>"""
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_WORD_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_FILTER_SLOTS = 2**20

# Minimum evidence to select a feature. Evidence is the G statistic for its over-representation in toxic documents.
_MIN_EVIDENCE = 6.0
# It must also be this many times more frequent in toxic documents: common words gain evidence from even a tiny imbalance.
_MIN_LIFT = 3.0
# Fraction of documents labelled toxic for reasons unrelated to their text. These labels are not attributed to any word.
_LABEL_NOISE = 0.005
_TRAINING_STEPS = 300
_INITIAL_BIAS = -9.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level model: log-odds are ``bias`` plus the ``weights`` of the features present. ``features`` is sorted."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def assess(self, text: Column | str, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's overall ``score`` from 0 to 1, ``n_sentences`` and ``offending`` sentences.

        Offending sentences score at least ``sentence_threshold``, and each has a ``start`` and ``length`` in code
        points. The score depends only on the text, so identical texts score the same. Null or wordless texts score 0.
        """
        return apply_in_slices(
            lambda texts: self._assess(texts, sentence_threshold),
            text,
            _ASSESSMENT_SCHEMA,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        table = pa.table(
            {
                "features": [self.features],
                "weights": [self.weights],
                "bias": [self.bias],
            }
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(
            np.array(row.features, np.int64),
            np.array(row.weights, np.float64),
            row.bias,
        )

    def _assess(self, texts: pa.Array, sentence_threshold: float) -> pa.Array:
        offsets, sentences = _split_sentences(texts)
        has_words, sentence_indices, feature_indices = _match_known_features(
            sentences, self.features
        )
        logits = self.bias + np.bincount(
            sentence_indices, self.weights[feature_indices], len(sentences)
        )
        hazards = np.logaddexp(0, logits) * has_words
        document_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        scores = -np.expm1(-hazards)
        flagged_indices = np.flatnonzero(has_words & (scores >= sentence_threshold))
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        starts = (
            char_offsets[flagged_indices]
            - char_offsets[offsets[document_indices[flagged_indices]]]
        )
        offending = make_struct_array(
            start=starts,
            length=np.diff(char_offsets)[flagged_indices],
            score=scores[flagged_indices],
        )
        return make_struct_array(
            score=np.abs(np.expm1(-np.bincount(document_indices, hazards, len(texts)))),
            n_sentences=np.diff(lengths_to_offsets(has_words)[offsets]),
            offending=make_list_array(
                np.searchsorted(flagged_indices, offsets), offending
            ),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 64 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a random sample of at most ``max_documents`` whole texts totalling at most ``max_bytes``. Features
    are counted on the executors; only occurrences of those associated with toxic documents are collected.

    Invalid or null labels, null ids and empty texts are skipped. An id with both labels is treated as toxic, and
    identical texts are deduplicated. If either class is missing, the model has no features and flags nothing as toxic.
    Other columns are ignored, and the result does not depend on the input partitioning.
    """
    sample_df = _sample_labelled_texts(
        documents, labels, max_documents, max_bytes, seed
    )
    features, evidence = _select_top_features(sample_df)
    if not len(features):
        return ToxicityModel(features, np.empty(0), -np.inf)

    def build_sentence_bags(texts: pa.Array) -> pa.Array:
        offsets, sentences = _split_sentences(texts)
        has_words, sentence_indices, feature_indices = _match_known_features(
            sentences, features
        )
        matched_sentences, group_starts = np.unique(sentence_indices, return_index=True)
        features_by_sentence = make_list_array(
            np.append(group_starts, len(sentence_indices)),
            feature_indices.astype(np.int32),
        )
        return make_struct_array(
            size=np.diff(lengths_to_offsets(has_words)[offsets]),
            uses=make_list_array(
                np.searchsorted(matched_sentences, offsets), features_by_sentence
            ),
        )

    bag_column = apply_in_slices(
        build_sentence_bags, "text", "struct<size: bigint, uses: array<array<int>>>"
    )
    bags = (
        sample_df.select("draw", "toxic", bag_column.alias("bag"))
        .select("draw", "toxic", "bag.*")
        .toArrow()
        .sort_by("draw")
    )
    bags = bags.filter(pc.greater(bags["size"], 0))
    return ToxicityModel(features, *_fit_noisy_or(_SentenceBags(bags), evidence))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, preserving all columns. Null and empty texts are kept."""
    return documents.filter(model.assess("text")["score"] < threshold)


def _sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample distinct labelled texts by lowest seeded hash, up to the limits. Return ``draw`` (the hash), ``toxic`` and ``text``."""
    valid_labels_df = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    texts_df = documents.select(
        "doc_id", "text", xxhash64(lit(seed), "text").alias("draw")
    )
    sizes_df = texts_df.select("doc_id", "draw", octet_length("text").alias("bytes"))
    labelled_df = sizes_df.filter(col("bytes").between(1, max_bytes)).join(
        valid_labels_df, "doc_id"
    )
    sample_keys_df = labelled_df.groupBy("draw").agg(
        F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes")
    )
    sample_keys_df = sample_keys_df.orderBy("draw").limit(max_documents)
    sample_keys_df = sample_keys_df.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("draw"))
    ).filter(col("bytes") <= max_bytes)
    sample_df = texts_df.join(broadcast(sample_keys_df), "draw").select(
        "draw", "toxic", "text"
    )
    return checkpoint_and_release_shuffles(sample_df.dropDuplicates(["draw"]))


def _select_top_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features with the highest evidence (G statistic), and their evidence."""

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        offsets, hashes = _extract_word_features(texts)
        sorted_hashes = [
            np.sort(hashes[start:end], axis=None)
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.array(
            [
                values[np.diff(values, prepend=values[:1] - 1) != 0]
                for values in sorted_hashes
            ],
            pa.list_(pa.int64()),
        )

    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.empty(0, np.int64), np.empty(0)
    features = apply_in_slices(extract_distinct_features, "text", "array<bigint>")
    occurrences_df = sample.select("toxic", explode(features).alias("feature"))
    counts_df = occurrences_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("count")
    )
    n_toxic = col("toxic")
    n_total = col("count")
    prior = class_counts[1] / sum(class_counts.values())

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    evidence = compute_g_term(n_toxic, n_total * prior) + compute_g_term(
        n_total - n_toxic, n_total * (1 - prior)
    )
    meets_min_lift = (
        n_toxic / class_counts[1] >= _MIN_LIFT * (n_total - n_toxic) / class_counts[0]
    )
    candidates_df = counts_df.filter(
        (n_toxic > 1) & meets_min_lift & (evidence >= _MIN_EVIDENCE)
    )
    top_features = candidates_df.select("feature", evidence.alias("evidence")).orderBy(
        desc("evidence"), "feature"
    )
    top_features = sorted(top_features.limit(MAX_FEATURES).collect())
    return np.array([row.feature for row in top_features], np.int64), np.array(
        [row.evidence for row in top_features]
    )


class _SentenceBags:
    """Labelled documents as bags of sentences. Sentences without a selected feature are stored only as a count."""

    def __init__(self, bags: pa.Table):
        sentence_offsets, sentences = unpack_list_array(bags["uses"].combine_chunks())
        feature_offsets, feature_indices = unpack_list_array(sentences)
        self.toxic = bags["toxic"].to_numpy() == 1
        self.plain = bags["size"].to_numpy() - np.diff(sentence_offsets)
        self.document_of_sentence = np.repeat(
            np.arange(len(bags)), np.diff(sentence_offsets)
        )
        self.sentence_of_use = np.repeat(
            np.arange(len(sentences)), np.diff(feature_offsets)
        )
        self.feature_of_use = feature_indices.to_numpy().astype(np.int64)

    def gradient(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        """Return the gradient of the negative log-likelihood with respect to the weights and the bias."""
        n_sentences = len(self.document_of_sentence)
        logits = bias + np.bincount(
            self.sentence_of_use, weights[self.feature_of_use], n_sentences
        )
        hazards = np.logaddexp(0, logits)
        baseline_hazard = np.logaddexp(0, bias)
        document_hazards = (
            np.bincount(self.document_of_sentence, hazards, len(self.toxic))
            + self.plain * baseline_hazard
        )
        document_hazards += _LABEL_NOISE
        document_grad = np.where(
            self.toxic, np.exp(-document_hazards) / np.expm1(-document_hazards), 1.0
        )
        sentence_grad = document_grad[self.document_of_sentence] * -np.expm1(-hazards)
        weight_grad = np.bincount(
            self.feature_of_use, sentence_grad[self.sentence_of_use], len(weights)
        )
        return (
            weight_grad,
            sentence_grad.sum()
            + document_grad @ self.plain * -np.expm1(-baseline_hazard),
        )


def _fit_noisy_or(
    bags: _SentenceBags, evidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using Adam with a decaying learning rate, clipping the weights to be non-negative.

    Any rare word in a toxic document could explain its label. A ridge penalty that decreases steeply with a feature's
    evidence favours words shared by many toxic documents instead.
    """
    ridge_penalty = 0.25 * (_MIN_EVIDENCE / evidence) ** 4
    params = np.append(np.zeros(len(evidence)), _INITIAL_BIAS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for learning_rate in np.linspace(0.4, 0, _TRAINING_STEPS, endpoint=False):
        weight_grad, bias_grad = bags.gradient(params[:-1], params[-1])
        grad = np.append(weight_grad + ridge_penalty * params[:-1], bias_grad)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 0.01)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _split_sentences(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return per-text offsets and sentences, splitting after a newline or a space that follows ``.``, ``!`` or ``?``."""
    data, offsets = texts_to_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    terminators = np.flatnonzero(
        (byte_values[:-1] == ord("."))
        | (byte_values[:-1] == ord("!"))
        | (byte_values[:-1] == ord("?"))
    )
    terminators = terminators[
        (byte_values[terminators + 1] == ord(" ")) & ~np.isin(terminators + 1, offsets)
    ]
    split_points = np.unique(
        np.concatenate(
            (terminators + 2, np.flatnonzero(byte_values == ord("\n")) + 1, offsets)
        )
    )
    return np.searchsorted(split_points, offsets), buffer_to_array(
        data, split_points, pa.string()
    )


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text word offsets and one row per word with the hashes of the lower-cased word and its stems."""
    data, offsets = texts_to_buffer(pc.utf8_lower(texts))
    byte_values = np.frombuffer(data, np.uint8).copy()
    # Curly quotes, dashes and wide spaces (U+2000 to U+203F) and CJK punctuation (U+3000 to U+303F) also delimit words.
    punctuation_starts = np.flatnonzero(
        (byte_values[:-2] | 1 == 0xE3) & (byte_values[1:-1] == 0x80)
    )
    byte_values[punctuation_starts[:, None] + np.arange(3)] = ord(" ")
    words = split_words(
        buffer_to_array(byte_values, offsets, pa.string()), _WORD_BYTE_TABLE
    )
    lengths = words.ends - words.starts

    def hash_stems(stem_length: int) -> np.ndarray:
        # A word no longer than the stem length yields its own hash again, so it adds no new feature.
        return hash_spans(
            words.data, words.starts, np.minimum(lengths, stem_length)
        ) + (lengths > stem_length)

    return words.bounds, np.stack(
        [words.hashes(), *map(hash_stems, _STEM_LENGTHS)], axis=1
    ).view(np.int64)


def _match_known_features(
    sentences: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of sentences that have words, and the sorted, distinct (sentence index, feature index) matches."""
    offsets, hashes = _extract_word_features(sentences)
    # Few words are model features, so a prefilter on the low hash bits avoids most of the binary searches.
    prefilter = np.zeros(_FILTER_SLOTS, bool)
    prefilter[features % _FILTER_SLOTS] = True
    word_indices, hash_columns = np.nonzero(prefilter[hashes & (_FILTER_SLOTS - 1)])
    feature_indices = np.minimum(
        np.searchsorted(features, hashes[word_indices, hash_columns]), len(features) - 1
    )
    is_match = features[feature_indices] == hashes[word_indices, hash_columns]
    packed_pairs = np.unique(
        (np.searchsorted(offsets, word_indices[is_match], side="right") - 1) << 32
        | feature_indices[is_match]
    )
    return np.diff(offsets) > 0, packed_pairs >> 32, packed_pairs & (2**32 - 1)
