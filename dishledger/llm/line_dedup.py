"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007).
Any two lines within the edit distance threshold share a deletion variant, and no step introduces false negatives:

1. Find exact duplicates by a 128-bit digest. A line that shares no contiguous run of words with another line cannot
   have a near duplicate, so it is filtered out before variants are generated.
2. Generate variants. A variant of a short line has `max_edits` marked gaps, each deleting at most one word. Long lines
   allow too many edits for that, so they are split into segments, and a variant deletes at most one word of a segment.
3. Join on the variant key. The earliest line with a given variant is its hub, and each line is verified against its
   earliest hub. This resolves all short lines and clusters of near duplicates.
4. An unresolved long line, such as a filled-in template, may still match another line with the same hub, so repeat the
   join on variants of the words in which these lines differ from the hub. Each line is verified against one candidate
   per variant, most likely first. Only if those fail is it verified against the earliest line with each signature
   (variant key plus extra and missing word counts). Pairwise comparison is the last resort, for lines that remain
   unmatched, and is limited to those signatures.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    expr,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from dishledger.llm import line_variants
from dishledger.llm.line_variants import EditRule
from dishledger.llm.shared_keys import find_shared_keys
from dishledger.llm.steps import (
    hint_no_broadcast,
    select_texts_with_id,
    map_slices,
    quoted_columns,
    save,
    materialize_and_clean_up,
    unique_column_name,
)
from dishledger.operators.lookups import prepare_for_skew_join
from dishledger.operators.ordering import add_row_numbers

_POSITION_COLUMNS = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_LINE_SCHEMA = (
    "doc_id long, line_no int, digest_a long, digest_b long, keys array<long>"
)
_MEMBER_COLUMNS = ["hub", "line", "is_open", "reach", "hub_reach"]
_DIFFERENCE_BATCH_SIZE = 10_000
# Candidate ranks to verify in each round. This only affects performance, not the result.
_VERIFICATION_ROUND_FILTERS = ("rank = 1", "rank BETWEEN 2 AND 5", "rank > 5")


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 6) -> DataFrame:
    """Return every row of `docs`, with the duplicate lines found by `repeated_lines` removed from `text`.

    The `removed_lines` column lists their line numbers. Null texts stay null, and rows without an id are unchanged.
    """
    return _remove_lines(
        docs.drop("removed_lines"),
        repeated_lines(docs, max_edits, min_words),
        "removed_lines",
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, but add no column and drop documents that lose all their words."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduplicated = _remove_lines(
        docs, repeated_lines(docs, max_edits, min_words), removed_col
    )
    return deduplicated.filter(
        (size(removed_col) == 0) | col("text").rlike(r"[^\x20\x09-\x0D]")
    ).select(quoted_columns(docs))


def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Return the `doc_id` and zero-based `line_no` of each line that duplicates an earlier one, as ordered by these.

    Texts are split on line feeds and lines are compared as word sequences; a line without words is never a duplicate.
    Two lines of at least `min_words` words also match if they differ by up to `max_edits` word insertions, deletions or
    substitutions. Unless `max_edits` is 0, the threshold rises to one edit per 20 words of the longer line if greater.
    The earlier line counts as a match even if it is itself a duplicate.
    """
    find_duplicates = partial(
        _find_duplicate_lines,
        select_texts_with_id(docs),
        EditRule(max_edits, min_words),
    )
    return materialize_and_clean_up(
        docs.sparkSession, find_duplicates, "repeated-lines"
    )


def find_line_subset_docs(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `doc_id` of each document whose lines all occur in the text with the same id in `originals`."""
    line_hashes = (
        "array_distinct(transform(split(text, '\\n'), line -> xxhash64(line)))"
    )
    doc_hashes, original_hashes = (
        select_texts_with_id(df).selectExpr("doc_id", line_hashes).distinct()
        for df in (docs, originals)
    )
    joined = doc_hashes.toDF("doc_id", "left").join(
        hint_no_broadcast(original_hashes.toDF("doc_id", "whole")), "doc_id"
    )
    return joined.filter(size(array_except("left", "whole")) == 0).select("doc_id")


def _find_duplicate_lines(texts: DataFrame, rule: EditRule) -> DataFrame:
    lines = save(
        map_slices(texts, partial(line_variants.describe_lines, rule), _LINE_SCHEMA),
        "lines",
    )
    exact_duplicates = save(_find_exact_duplicates(lines.drop("keys")), "copies")
    candidates = (
        _find_lines_with_shared_keys(lines)
        .join(hint_no_broadcast(exact_duplicates), _POSITION_COLUMNS, "left_anti")
        .distinct()
    )
    candidates = save(
        _with_line_id_and_text(save(candidates, "suspects"), texts), "suspects"
    )

    hub_edges = save(_build_hub_edges(candidates, rule), "spokes")
    linked_lines = hint_no_broadcast(
        hub_edges.selectExpr("explode(array(line, hub)) AS line").distinct()
    )
    candidates = save(
        candidates.join(linked_lines, "line", "left_semi").dropDuplicates(["line"]),
        "suspects",
    )
    earliest_hubs = hub_edges.groupBy("line").agg(F.min("hub").alias("other"))
    matched = _verified(earliest_hubs, candidates, rule)
    near_duplicates = matched.union(
        _match_within_hub_groups(
            _build_unresolved_groups(hub_edges, earliest_hubs, matched),
            candidates,
            rule,
        )
    )
    return exact_duplicates.union(
        candidates.drop("text")
        .join(hint_no_broadcast(near_duplicates), "line", "left_semi")
        .select(_POSITION_COLUMNS)
    )


def _find_exact_duplicates(line_digests: DataFrame) -> DataFrame:
    digest_stats = line_digests.groupBy(_DIGEST_COLUMNS).agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("earliest"), count("*").alias("lines")
    )
    duplicate_digests = hint_no_broadcast(
        save(digest_stats.filter("lines > 1").drop("lines"), "repeated")
    )
    return (
        line_digests.join(duplicate_digests, _DIGEST_COLUMNS)
        .filter(struct(*_POSITION_COLUMNS) != col("earliest"))
        .select(_POSITION_COLUMNS)
    )


def _find_lines_with_shared_keys(lines: DataFrame) -> DataFrame:
    """Return the positions of the lines that share a blocking key with a non-identical line."""
    n_keys = lines.selectExpr("coalesce(sum(size(keys)), 0)").first()[0]
    candidate_digests = find_shared_keys(
        lines.select("digest_a", "keys"),
        line_variants.run_keys,
        n_keys,
        with_keys=False,
    )
    return (
        lines.drop("keys")
        .join(
            hint_no_broadcast(candidate_digests.toDF("digest_a")),
            "digest_a",
            "left_semi",
        )
        .select(_POSITION_COLUMNS)
    )


def _with_line_id_and_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the lines at `positions` with their `text` and a `line` id that increases in corpus order."""
    numbered = add_row_numbers(positions, _POSITION_COLUMNS, "line")
    positions_by_doc = numbered.groupBy("doc_id").agg(
        collect_list(struct("line", "line_no")).alias("wanted")
    )
    zipped_lines = arrays_zip(
        "wanted", _select_lines(col("wanted.line_no")).alias("text")
    )
    lines = texts.join(hint_no_broadcast(positions_by_doc), "doc_id").select(
        "doc_id", inline(zipped_lines)
    )
    return lines.select("doc_id", "wanted.*", "text")


def _build_hub_edges(lines: DataFrame, rule: EditRule) -> DataFrame:
    """Return an edge from each `line` to every earlier `hub`, the first line to have one of its variants."""
    estimated_words = lines.selectExpr(
        "coalesce(sum(octet_length(text)), 0) DIV 5"
    ).first()[0]
    shared_variants = find_shared_keys(
        lines.select("line", "text"),
        partial(line_variants.deletion_variants, rule),
        estimated_words,
    )
    shared_variants = save(
        shared_variants.withColumnRenamed("owner", "line"), "variants"
    )
    hubs = hint_no_broadcast(
        prepare_for_skew_join(
            shared_variants.groupBy("key").agg(F.min("line").alias("hub"))
        )
    )
    return (
        shared_variants.join(hubs, "key")
        .filter("hub < line")
        .select("line", "hub")
        .distinct()
    )


def _build_unresolved_groups(
    hub_edges: DataFrame, earliest_hubs: DataFrame, matched: DataFrame
) -> DataFrame:
    """Return the members of every hub group with an unresolved line, including the hub. `is_open` flags those lines.

    Near duplicates are hubs of each other, so each group is reassigned as a whole to its hub's own earliest hub. This
    keeps the number of groups per line small without splitting any candidate pair.
    """
    flagged_edges = hub_edges.join(
        hint_no_broadcast(matched.selectExpr("line", "false AS is_open")),
        "line",
        "left",
    ).fillna(True)
    hubs = flagged_edges.filter("is_open").select("hub").distinct()
    hubs = hubs.join(
        hint_no_broadcast(earliest_hubs.toDF("hub", "other")), "hub", "left"
    )
    hubs = save(hubs.selectExpr("hub", "coalesce(other, hub) AS centre"), "open-hubs")
    members = flagged_edges.join(hint_no_broadcast(hubs), "hub").selectExpr(
        "centre AS hub", "line", "is_open"
    )
    members_with_hubs = members.union(hubs.selectExpr("centre", "hub", "false"))
    return members_with_hubs.groupBy("hub", "line").agg(
        bool_or("is_open").alias("is_open")
    )


def _match_within_hub_groups(
    members: DataFrame, lines: DataFrame, rule: EditRule
) -> DataFrame:
    """Return each unresolved `line` that is a near duplicate of an earlier member of one of its groups."""
    variants = save(_build_difference_variants(members, lines, rule), "variants")
    signature_cols = ["key", "its_extra", "its_lacking"]
    variant_index = variants.selectExpr(
        "key", "extra AS its_extra", "lacking AS its_lacking", "line AS other"
    )
    lines = save(
        lines.join(
            hint_no_broadcast(variants.select("line").distinct()), "line", "left_semi"
        ),
        "holders",
    )
    unresolved_variants = variants.filter("is_open")
    matched = _verify_candidates_in_rounds(
        save(_generate_candidates(unresolved_variants, variant_index), "offers"),
        lines,
        rule,
    )
    unmatched = unresolved_variants.join(
        hint_no_broadcast(matched), "line", "left_anti"
    )
    earliest_by_signature = hint_no_broadcast(
        prepare_for_skew_join(
            variant_index.groupBy(signature_cols).agg(F.min("other").alias("other"))
        )
    )
    fallback_candidates = save(
        unmatched.join(earliest_by_signature, "key").filter(_candidate_predicate()),
        "met",
    )
    if fallback_candidates.isEmpty():
        return matched
    fallback_matches = _verified(fallback_candidates, lines, rule)
    remaining = fallback_candidates.select("line", *signature_cols).join(
        hint_no_broadcast(fallback_matches), "line", "left_anti"
    )
    pairwise_matches = _verified(
        remaining.join(hint_no_broadcast(variant_index), signature_cols).filter(
            "other < line"
        ),
        lines,
        rule,
    )
    return matched.union(fallback_matches).union(pairwise_matches)


def _generate_candidates(variants: DataFrame, holders: DataFrame) -> DataFrame:
    """Pair each `line` with at most one earlier `other` per variant. Pairs that delete fewer words get a lower `rank`.

    `holders` is aggregated to one row per key, containing the earliest line and the one with the fewest deletions, so
    the join does not fan out however many lines share a variant.
    """
    candidate_struct = "struct(other, its_extra, its_lacking)"
    representatives = holders.groupBy("key").agg(
        expr(f"min({candidate_struct}) AS earliest"),
        expr(
            f"min_by({candidate_struct}, struct(its_extra + its_lacking, other)) AS nearest"
        ),
    )
    when_clauses = " ".join(
        f"WHEN {_candidate_predicate(f'{name}.')} THEN {name}"
        for name in ("nearest", "earliest")
    )
    joined = variants.join(
        hint_no_broadcast(prepare_for_skew_join(representatives)), "key"
    ).selectExpr("*", f"CASE {when_clauses} END AS offer")
    candidates = joined.filter("offer IS NOT NULL").select(
        "line", "extra", "lacking", "offer.*"
    )
    pairs = candidates.groupBy("line", "other").agg(
        expr("min(extra + lacking + its_extra + its_lacking) AS deleted")
    )
    return pairs.selectExpr(
        "line",
        "other",
        "row_number() OVER (PARTITION BY line ORDER BY deleted, other) AS rank",
    )


def _verify_candidates_in_rounds(
    candidates: DataFrame, lines: DataFrame, rule: EditRule
) -> DataFrame:
    """Return each `line` that matches a candidate. One match is enough, so matched lines skip later rounds."""
    matched = candidates.select("line").limit(0)
    for rank_filter in _VERIFICATION_ROUND_FILTERS:
        round_candidates = candidates.filter(rank_filter)
        if round_candidates.isEmpty():
            break
        matched = matched.union(
            _verified(
                round_candidates.join(hint_no_broadcast(matched), "line", "left_anti"),
                lines,
                rule,
            )
        )
    return matched


def _candidate_predicate(prefix: str = "") -> str:
    """Build a SQL predicate: the candidate (columns under `prefix`) precedes `line` and may be within `reach` edits."""
    return f"{prefix}other < line AND extra + {prefix}its_lacking <= reach AND lacking + {prefix}its_extra <= reach"


def _build_difference_variants(
    members: DataFrame, lines: DataFrame, rule: EditRule
) -> DataFrame:
    """Sort each member's word differences from its hub by frequency within the group, and generate their variants."""
    pairs = _join_pair_texts(members.withColumnRenamed("hub", "other"), lines)
    schema = "hub long, line long, is_open boolean, reach long, hub_reach long, words array<long>"
    differences = save(
        map_slices(pairs, partial(line_variants.differences, rule), schema),
        "differences",
    )
    words = differences.select(*_MEMBER_COLUMNS, explode_outer("words").alias("word"))
    word_counts = words.groupBy("hub", "word").agg(count("word").alias("holders"))
    words_with_counts = words.join(
        hint_no_broadcast(save(word_counts.filter("holders > 1"), "common-words")),
        ["hub", "word"],
        "left",
    )
    agg_exprs = [
        "sort_array(collect_list(IF(holders IS NULL, NULL, struct(holders, word)))).word AS shared",
        "count_if(holders IS NULL AND word & 1 = 1) AS own_extra",
        "count_if(holders IS NULL AND word & 1 = 0) AS own_lacking",
    ]
    ranked = (
        words_with_counts.groupBy(_MEMBER_COLUMNS)
        .agg(*map(expr, agg_exprs))
        .filter("own_extra <= reach AND own_lacking <= reach")
    )
    schema = (
        "line long, is_open boolean, reach long, key long, extra long, lacking long"
    )
    return map_slices(
        ranked,
        line_variants.difference_variants,
        schema,
        _DIFFERENCE_BATCH_SIZE,
        "shared",
    )


def _verified(candidates: DataFrame, lines: DataFrame, rule: EditRule) -> DataFrame:
    """Return each `line` in `candidates` that is within the edit distance threshold of its `other`."""
    pairs = _join_pair_texts(candidates.select("line", "other").distinct(), lines)
    return save(
        map_slices(pairs, partial(line_variants.close_lines, rule), "line long"),
        "settled",
    )


def _join_pair_texts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    texts = lines.select("line", "text")
    return pairs.join(
        hint_no_broadcast(texts.toDF("other", "other_text")), "other"
    ).join(hint_no_broadcast(texts), "line")


def _remove_lines(docs: DataFrame, positions: DataFrame, removed_col: str) -> DataFrame:
    """Remove the lines at `positions` from `text`, and list their line numbers in a new column named `removed_col`."""
    removed_by_doc = positions.groupBy("doc_id").agg(
        sort_array(collect_set("line_no")).alias(removed_col)
    )
    joined = docs.join(
        hint_no_broadcast(save(removed_by_doc, "removed-lines")), "doc_id", "left"
    )
    kept_line_numbers = array_except(
        sequence(lit(0), size(split("text", "\n")) - 1), removed_col
    )
    text = when(isnull(removed_col), col("text")).otherwise(
        array_join(_select_lines(kept_line_numbers), "\n")
    )
    return joined.withColumns(
        {"text": text, removed_col: coalesce(removed_col, array())}
    )


def _select_lines(line_numbers: Column) -> Column:
    """Select the lines of `text` at `line_numbers`. The outer lambda makes Spark split the text only once."""
    return transform(
        array(split("text", "\n")),
        lambda lines: transform(line_numbers, lambda n: get(lines, n)),
    )[0]
