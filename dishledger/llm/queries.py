"""Entry points that run each corpus operator with production settings, given a session and a folder of tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2

from dishledger.files import create_scratch_dir
from dishledger.llm import (
    bpe,
    clustering,
    decontamination,
    jaccard_join,
    line_dedup,
    lm_scoring,
    pii,
    quality_classifier,
    quality_rules,
    resampling,
    sharding,
    warc,
)
from dishledger.llm.boosting import BoostedTrees
from dishledger.llm.steps import save, semi_join_ids
from dishledger.session import configure_session


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{table_name}.parquet")


def resolve_word_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the corpus tokenizer vocabulary in `folder`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out(num_folds: int) -> Column:
    """Return a predicate for the holdout fold: one of `num_folds` hash-based folds, excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 1


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> BoostedTrees:
    """Train the quality classifier, holding out one third of the labels."""
    return quality_classifier.train_classifier(
        docs, read_table(spark, folder, "labels").filter(~is_held_out(3))
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark passage, with the matching item and position."""
    return decontamination.find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    return bpe.compute_round_trip_digests(
        _read_texts(spark, folder), resolve_word_tokenizer_file()
    ).drop("text")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate lines removed, along with the removed line numbers."""
    return line_dedup.dedup_lines(_read_texts(spark, folder)).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "concat_ws(',', removed_lines) AS removed_lines",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _read_texts(spark, folder)
    scored_df = quality_classifier.score_quality(
        docs, train_quality_model(spark, docs, folder)
    )
    return scored_df.select(
        "doc_id", is_held_out(3).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule metrics and filter result, using positively labelled documents as trusted text."""
    docs = _read_texts(spark, folder)
    trusted_docs = semi_join_ids(
        docs, read_table(spark, folder, "labels").filter("quality = 1")
    )
    return quality_rules.evaluate_quality_rules(
        docs, quality_rules.fit_weights(trusted_docs, docs)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the unobfuscated spans."""
    spans_df = pii.detect_pii(_read_texts(spark, folder)).selectExpr(
        "doc_id", "spans", "filter(spans, span -> NOT span.disguised) AS plain"
    )
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.PII_KINDS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained with a 20% holdout."""
    docs = _read_texts(spark, folder)
    model = lm_scoring.train_language_model(docs.filter(~is_held_out(5)))
    scored_df = lm_scoring.score_unigram_baseline(docs, model).join(
        lm_scoring.score_documents(docs, model), "doc_id"
    )
    return scored_df.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join.find_similarity_groups(
        _read_texts(spark, folder), shingle_words=3, threshold=0.9
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's record metadata and resolved payload size and digest."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    payload_metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_metrics)
    records = save(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", *payload_metrics
        ),
        "records",
    )
    resolved_df = warc.resolve_revisits(records, tuple(payload_metrics))
    return resolved_df.select(
        "page_id",
        *payload_metrics,
        "record_type",
        col("original_id").alias("refers_to"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 evenly sized shards and return each written row's size, checksum and position."""
    sharded_df = sharding.write_shards(
        read_table(spark, folder, "documents"),
        f"{create_scratch_dir(spark, 'shards')}/rows",
    )
    return sharded_df.selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    ranked_df = resampling.rank_documents(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run three k-means iterations with k=16 and return each embedding's cluster and distance, plus the inertias."""
    return clustering.cluster_vectors(read_table(spark, folder, "embeddings")).report()


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
