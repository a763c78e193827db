"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input columns, whatever
their names. All stages process texts of any length without truncation and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dishledger.llm import (
    bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_classifier,
)
from dishledger.llm.queries import (
    train_quality_model,
    read_table,
    resolve_word_tokenizer_file,
)
from dishledger.llm.steps import quoted_columns, save


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text. Each row is scored on its text alone, even if its id is duplicated or null.
    """
    return quality_classifier.drop_low_quality(
        docs, train_quality_model(spark, docs, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents with no lines left, and recompute `n_chars`.

    Null or empty texts and rows with a null id are unchanged. Rows that share an id have the same lines removed.
    """
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long")).select(
        quoted_columns(docs)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Line deduplication reduces a near duplicate to only the lines that differ, so documents are matched on both their
    current text and their original text in `documents`. Texts without words and rows with a null id never match and
    are kept. Rows that share an id are kept or dropped together.
    """
    original_df = read_table(spark, sf_dir, "documents")
    original_groups = jaccard_join.find_similarity_groups(
        original_df, shingle_words=5, threshold=0.8
    )
    valid_groups = original_groups.join(
        line_dedup.find_line_subset_docs(docs, original_df), "doc_id", "left_semi"
    )
    return jaccard_join.drop_near_duplicates(
        docs, shingle_words=5, threshold=0.8, known_groups=valid_groups
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark passage.

    Null or empty texts and rows with a null id are kept. Rows that share an id are kept or dropped together.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for every row, including duplicates. Null or empty text has no tokens."""
    return bpe.encode_documents(
        docs.select("doc_id", "text"), resolve_word_tokenizer_file()
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to shared storage and read back by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
