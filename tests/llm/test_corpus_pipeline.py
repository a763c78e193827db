import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dishledger.llm.queries import resolve_word_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    junk,
    prose,
    with_placeholder_columns,
    words,
)

CONFLICTING_COLUMN_NAMES = (
    "score",
    "predicted",
    "removed_lines",
    "component_id",
    "item_id",
    "key",
    "token_ids",
    "meta.url",
)


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(12)
    return [
        f"{prose(rng, 200)}|{prose(rng, 30)}".replace("\n", " ").replace("|", "\n")
        for _ in range(60)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, clean):
    """Write a test corpus and return its directory.

    Clean documents start at id 0 and low-quality ones at 100. Ids 200-203 are an exact duplicate, a near-duplicate,
    a document containing a benchmark item and a document with a duplicated line.
    """
    rng = random.Random(13)
    path = tmp_path_factory.mktemp("corpus")
    item, prefix, unique_line = (
        prose(rng, count).replace("\n", " ") for count in (40, 150, 200)
    )
    injected = [
        clean[0],
        f"Two more {clean[1]}",
        f"{prefix} {item}",
        f"{unique_line}\n{clean[2].splitlines()[1]}",
    ]
    rows = [
        *enumerate(clean),
        *((key, junk(rng, 200)) for key in range(100, 160)),
        *enumerate(injected, 200),
    ]
    labels = [(key, int(key < 100)) for key, _ in rows if key < 200]
    documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, folder, clean
):
    unique_line = (
        spark.read.parquet(f"{folder}/documents.parquet")
        .filter("doc_id = 203")
        .first()
        .text.splitlines()[0]
    )
    tokenizer = Tokenizer.from_file(resolve_word_tokenizer_file())
    expected = dict(enumerate(clean)) | {203: unique_line}
    encoded = {
        key: row.token_ids
        for key, row in index_by_id(corpus_pipeline.run(spark, folder)).items()
    }
    assert encoded == {
        key: tokenizer.encode(text, add_special_tokens=False).ids
        for key, text in expected.items()
    }


def test_removes_near_duplicate_shortened_by_line_dedup(spark, tmp_path):
    rng = random.Random(14)
    lines = [" ".join(words(rng, 30)) for _ in range(22)]
    texts = ["\n".join([*lines[:19], last_line]) for last_line in lines[19:]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    # An earlier stage dropped the first document, and line dedup reduced the third to its only unique line.
    deduped_df = corpus_pipeline.keep_one_per_group(
        spark, documents(spark, [(1, texts[1]), (2, lines[21])]), str(tmp_path)
    )
    assert index_by_id(deduped_df).keys() == {1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, clean, name, stage
):
    rows = [
        (0, clean[0]),
        (0, clean[0]),
        (None, clean[1]),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    docs = with_placeholder_columns(documents(spark, rows), *CONFLICTING_COLUMN_NAMES)
    result = stage(spark, docs, folder)
    duplicate_rows = [row for row in result.collect() if row.doc_id == 0]
    if name == "bpe_encoding":
        assert len(duplicate_rows) == 2 and result.count() == len(rows)
    else:
        assert (
            result.columns == docs.columns
            and duplicate_rows == docs.filter("doc_id = 0").collect()
        )
    assert stage(spark, docs.filter("false"), folder).isEmpty()
