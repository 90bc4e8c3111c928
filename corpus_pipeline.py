"""Pipeline that converts a raw corpus into token ids for training.

Each stage takes a session, the output of the previous stage, and the data directory containing the
classifier training labels. All stages except the last return the ``documents`` columns.

Null and empty texts pass through the first two stages unchanged. Near-duplicate removal then keeps a
single document among those with no words (including those that were entirely boilerplate) and one copy
of any duplicate rows. Long texts are not truncated, extra columns are dropped, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, when

from loamflow.llm import boilerplate, byte_bpe, mixing, queries, simhash
from loamflow.session import build_session
from loamflow.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the classifier chain flags as toxic."""
    return (
        queries.judge_toxicity(docs, sf_dir)
        .filter(~col("toxic"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources and update ``n_chars``. No documents are dropped."""
    cleaned_df = boilerplate.remove_boilerplate(docs, keep_first=True)
    n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain weights, dropping, keeping or repeating each document by its sampling rate."""
    return mixing.resample(docs, queries.fit_mixture(docs, sf_dir)).select(
        *DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    encoded_df = byte_bpe.encode_texts(docs, queries.BYTE_RANKS, round_trip=True)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        expr("decoded = binary(coalesce(text, ''))").alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and encode a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
