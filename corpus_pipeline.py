"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, tokenise and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is written as Parquet
to shared storage and read back by the next stage, so executor loss recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, struct, when

from txrisk.llm.bpe import Vocabulary
from txrisk.llm.jaccard import drop_near_duplicates
from txrisk.llm.packing import assemble_sequences, pack_documents
from txrisk.llm.queries import END_OF_DOCUMENT_ID, read, train_toxicity_model
from txrisk.llm.suffix_dedup import remove_repeated_passages
from txrisk.llm.toxicity import drop_toxic
from txrisk.session import build_session, new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Classification uses only the text. All columns are preserved, and rows with null or empty text are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles).

    All columns are preserved. Rows with a null id or no words are kept; rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 50 or more words, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. Other columns, and rows with a null id or a null or short text, are
    unchanged. Rows with the same id and text have the same passages removed.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("removed_chars") == 0

    def build_output_column(name: str) -> Column:
        original = col("row")[name]
        updated = {"text": col("text"), "n_chars": length("text")}
        return (
            when(is_unchanged, original).otherwise(updated[name])
            if name in updated
            else original
        ).alias(name)

    # Drop rows with a generator, because a filter would make Spark evaluate the passage removal twice per text.
    output_rows = when(
        is_unchanged | col("text").rlike(r"\S"),
        array(struct(*map(build_output_column, docs.columns))),
    )
    return deduped_df.select(inline(output_rows))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 2,048-token sequences, returning one row per piece with its packed ``ids``.

    Every row is packed; a null or empty text yields only the end-of-document id. Other columns are ignored.
    """
    pieces_df = pack_documents(docs, Vocabulary(), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces, read back from Parquet."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write its training sequences as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
