import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dishledger.llm.queries import importance_ranks
from dishledger.llm.quickselect import kth_smallest
from dishledger.llm.resampling import (
    HashedNgramFeatures,
    select_sampled_documents,
    rank_documents,
)
from tests.comparison import assert_same_rows, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_placeholder_columns,
)


def brute_force(
    rows, target_texts, percent=10, min_words=20, features=HashedNgramFeatures()
):
    """Compute reference importance ranks using in-memory n-gram counts and a full sort."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def hash_ngrams(text):
        tokens = tokenize(text)
        widths = range(1, features.max_words + 1)
        ngrams = [
            tokens[i : i + width]
            for width in widths
            for i in range(len(tokens) - width + 1)
        ]
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    raw_total, target_total = (
        counts.total() + features.buckets for counts in (raw_counts, target_counts)
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    scored = []
    for doc_id, text in rows:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        uniform = (
            int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(tokenize(text)), len(hash_ngrams(text)), weight, score, None]
        )
    eligible = sorted(
        (row for row in scored if row[1] >= min_words),
        key=lambda row: (-row[4], row[0]),
    )
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[5] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize("pivots, positions", [(1, [137]), (63, [1, 150, 290, 600])])
def test_quickselect_matches_full_sort_with_many_tied_keys(spark, pivots, positions):
    rng = random.Random(0)
    keys = [(0, 0)] * 200 + [
        (rng.randint(-3, 3), rng.randint(-(2**63), 2**63 - 1)) for _ in range(400)
    ]
    df = make_df(spark, keys, "a long, b long")
    assert [kth_smallest(df, ["a", "b"], k, pivots) for k in positions] == [
        sorted(keys)[k - 1] for k in positions
    ]
    with pytest.raises(IndexError):
        kth_smallest(df, ["a", "b"], 601, pivots)


@pytest.mark.parametrize(
    "percent, features",
    [
        (10, HashedNgramFeatures()),
        (100, HashedNgramFeatures(3, 97)),
        (0, HashedNgramFeatures(2, 1)),
    ],
)
def test_rank_documents_matches_brute_force(spark, percent, features):
    rng = random.Random(percent)
    texts = [prose(rng, rng.randint(10, 60)).title() for _ in range(150)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, "É_é a-b ÀB " * 9, prose(rng, 40_000)], -20
        ),
        (-20, texts[0]),
    ]
    target_texts = [*texts[:5], None, ""]
    docs = with_placeholder_columns(
        documents(spark, [*rows, (None, "no id")]), "weight", "rank", "meta.url"
    )
    ranked_df = rank_documents(
        docs, documents(spark, target_texts), percent, features=features
    )
    assert_same_rows(
        ranked_df, brute_force(rows, target_texts, percent, features=features)
    )


def test_duplicates_tied_at_cutoff_do_not_exceed_sample_size(spark):
    ranked_df = rank_documents(
        documents(spark, [(1, "a b")] * 10),
        documents(spark, []),
        percent=30,
        min_words=1,
    )
    assert Counter(row.rank for row in ranked_df.collect()) == {
        1: 1,
        2: 1,
        3: 1,
        None: 7,
    }


def test_sampled_documents_match_target_language(spark):
    rng = random.Random(4)
    texts = [
        prose(rng, 80).replace("a", "y" if doc_id % 10 == 0 else "a")
        for doc_id in range(220)
    ]
    docs = with_placeholder_columns(documents(spark, texts[:200]), "meta.url", "rank")
    sampled_df = select_sampled_documents(
        docs, rank_documents(docs, documents(spark, texts[::10]))
    )
    assert sampled_df.columns == ["doc_id", "text", "meta.url", "rank"]
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(0, 200, 10))


def test_empty_input_returns_no_rows(spark):
    assert rank_documents(
        documents(spark, []), documents(spark, ["some target"])
    ).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    docs, benchmark = (
        pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in docs.to_pylist()],
        benchmark["text"].to_pylist(),
    )
    assert_same_rows(
        importance_ranks(spark, str(data_dir / "sf0.001")),
        [(row[0], *row[2:]) for row in expected],
    )
