"""Filter documents by heuristic text rules and by their likelihood under trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into buckets, and a multinomial over the buckets is fitted to each of the two
corpora (Xie et al., "Data selection for language models via importance resampling", 2023). A document's
score is its log-likelihood ratio per n-gram. Only built-in Spark functions are used, and only
bucket counts are shuffled.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    pmod,
)

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
# Splitting on a single literal character is much cheaper than a regex match for every word.
_WORDS_SQL = r"array_remove(split(regexp_replace(text, r'[\x09-\x0D]', ' '), ' '), '')"
# Weights are fixed-point integers (millionths of a nat), so sums do not depend on the order of addition.
_UNITS_PER_NAT = 1_000_000


def fit_weights(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = 1 << 15,
    prior_per_bucket: int = 20,
) -> list[int]:
    """Return the log ratio of each bucket's probability in the `text` of `trusted` to its probability in `raw`.

    The trusted counts are smoothed towards the raw distribution with `prior_per_bucket` pseudo-counts per bucket,
    so a small trusted set does not over-penalize unseen n-grams. An empty trusted set gives all-zero weights.
    """
    trusted_counts = _bucket_counts(trusted, num_buckets)
    raw_counts = _bucket_counts(raw, num_buckets)
    prior = prior_per_bucket * num_buckets
    trusted_total = sum(trusted_counts) + prior
    raw_total = sum(raw_counts) + num_buckets
    raw_probs = ((count + 1) / raw_total for count in raw_counts)
    ratios = (
        (count / raw_prob + prior) / trusted_total
        for count, raw_prob in zip(trusted_counts, raw_probs)
    )
    return [round(math.log(ratio) * _UNITS_PER_NAT) for ratio in ratios]


def evaluate_quality_rules(
    docs: DataFrame,
    weights: Sequence[int],
    min_log_ratio: float = -0.05,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's `doc_id`, the metrics below, and the `base_failed` and `kept` flags.

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by a trigram that occurs more than once;
    - `log_ratio`: the mean n-gram weight in nats, or 0 if there are no words.

    `base_failed` flags documents with too few words or too many repeated words. Other documents are kept if
    `log_ratio` is at least `min_log_ratio`. The default is slightly negative because typical documents in a
    mostly high-quality corpus score around 0.
    """
    weight_array = from_json(lit(json.dumps(list(weights))), "array<long>")
    total_weight = aggregate(
        concat("unigrams", "bigrams"),
        lit(0).cast("long"),
        lambda acc, ngram: acc
        + get(weight_array, pmod(ngram, len(weights)).cast("int")),
    )
    prepared_df = _with_ngrams(docs, "doc_id").withColumns(
        {
            "summed": total_weight,
            "lines": expr(
                rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN})"
            ),
            "packed": expr(_PACKED_WINDOWS_SQL),
        }
    )
    prepared_df = prepared_df.withColumn("windows", expr(_CANDIDATE_WINDOWS_SQL))
    # The `inline` generator blocks predicate pushdown, which would otherwise recompute the arrays many times.
    metrics_df = prepared_df.selectExpr(
        "doc_id",
        f"""inline(array(struct(
            bigint(size(words)) AS n_words,
            bigint(length(array_join(words, ''))) AS word_chars,
            bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols,
            bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
            bigint({_REPEATED_WORD_COUNT_SQL}) AS n_repeat_words,
            summed / greatest(2 * size(words) - 1, 1) / {_UNITS_PER_NAT} AS log_ratio)))""",
    )
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    is_kept = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


# Sorting makes duplicate trigrams adjacent, so a text of n words costs O(n log n) rather than O(n^2).
# Longs sort much faster than structs, so each trigram is first packed as a 32-bit hash plus its start index.
# Only trigrams that collide on those 32 bits are sorted again by their full hash.
_PACKED_WINDOWS_SQL = """
    sort_array(transform(
        slice(unigrams, 3, size(bigrams)), (third, i) -> shiftleft(xxhash64(bigrams[i], third), 32) | i))
"""
_CANDIDATE_WINDOWS_SQL = """
    sort_array(transform(
        transform(
            filter(packed, (own, i) ->
                shiftright(own ^ get(packed, i - 1), 32) = 0 OR shiftright(own ^ get(packed, i + 1), 32) = 0),
            own -> int(own & 2147483647)),
        start -> struct(xxhash64(bigrams[start], unigrams[start + 2]) AS hash, start AS start)))
"""
_REPEATED_WORD_COUNT_SQL = """
    size(array_distinct(flatten(transform(
        filter(windows, (own, i) -> own.hash = get(windows, i - 1).hash OR own.hash = get(windows, i + 1).hash),
        own -> array(own.start, own.start + 1, own.start + 2)))))
"""


def _with_ngrams(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Tokenize each text into `words` and add the 64-bit hashes of its `unigrams` and `bigrams`."""
    return (
        docs.selectExpr(*passthrough_cols, "coalesce(text, '') AS text")
        .selectExpr("*", f"{_WORDS_SQL} AS words")
        .selectExpr("*", "transform(words, word -> xxhash64(word)) AS unigrams")
        .selectExpr(
            "*",
            "transform(slice(unigrams, 2, size(unigrams)), (w, i) -> xxhash64(unigrams[i], w)) AS bigrams",
        )
    )


def _bucket_counts(docs: DataFrame, num_buckets: int) -> list[int]:
    ngrams_df = _with_ngrams(docs).selectExpr(
        "explode(concat(unigrams, bigrams)) AS gram"
    )
    counts = dict(ngrams_df.groupBy(pmod("gram", num_buckets)).count().collect())
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]
