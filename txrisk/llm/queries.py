"""Predefined queries over the corpus operators. Each takes a Spark session and a data directory.

The directory contains one ``NAME.parquet`` file or directory per table in ``TABLE_SCHEMAS`` and is never modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from txrisk.llm import bpe, fingerprints
from txrisk.llm.chat import format_conversations
from txrisk.llm.chunk_dedup import remove_repeated_chunks
from txrisk.llm.embedding_dedup import find_near_duplicate_vectors
from txrisk.llm.jaccard import cluster_near_duplicates
from txrisk.llm.license_templates import NAME_TEMPLATES
from txrisk.llm.licenses import scan_licenses
from txrisk.llm.packing import pack_documents
from txrisk.llm.suffix_dedup import remove_repeated_passages
from txrisk.llm.toxicity import ToxicityModel, fit_toxicity

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{str(sf_dir).rstrip('/')}/{table_name}.parquet"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized_df = read(spark, sf_dir, "documents").select(
        "doc_id", bpe.round_trip("text", bpe.Vocabulary()).alias("coded")
    )
    return tokenized_df.select(
        "doc_id",
        bpe.token_count("coded.ids").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def without_repeated_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove long runs of previously seen chunks, returning each document's remaining text and removed spans."""
    return remove_repeated_chunks(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 50+ words, returning each document's remaining text and removed spans."""
    return remove_repeated_passages(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, and whether it is in the holdout set."""
    assessment = train_toxicity_model(spark, sf_dir).assess("text").alias("assessment")
    return (
        read(spark, sf_dir, "documents")
        .select("doc_id", _is_holdout().alias("held_out"), assessment)
        .select(
            "doc_id",
            "held_out",
            "assessment.score",
            (col("assessment.score") >= 0.5).cast("int").alias("predicted"),
            "assessment.n_sentences",
            "assessment.offending",
        )
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% held out for evaluation."""
    return fit_toxicity(
        read(spark, sf_dir, "documents"),
        read(spark, sf_dir, "labels").filter(~_is_holdout()),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces_df = pack_documents(
        read(spark, sf_dir, "documents"), bpe.Vocabulary(), END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect licences per document. The ``base`` columns count and locate name-only matches of the three most common."""
    base_labels = [template.label for template in NAME_TEMPLATES]
    findings_df = scan_licenses(read(spark, sf_dir, "documents"))
    return findings_df.withColumn(
        "base", F.filter("phrases", lambda phrase: phrase["label"].isin(base_labels))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label using a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        read(spark, sf_dir, "embeddings"), within="label"
    )


def document_sketches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated number of distinct shingles."""
    sketches_df = read(spark, sf_dir, "documents").select(
        "doc_id", fingerprints.sketch_text("text").alias("sketch")
    )
    return sketches_df.withColumn(
        "distinct_shingles", fingerprints.estimate_cardinality("sketch")
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    return format_conversations(read(spark, sf_dir, "conversations"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
