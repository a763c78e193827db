"""Group documents by the Jaccard similarity of their word shingle sets, with no false negatives.

1. Documents with identical sets are deduplicated to one representative.
2. Parity sketches are split into blocks per size band and joined on equal blocks (see `parity_sketch`).
3. Each bucket of equal blocks is verified against its most central document, the hub. This resolves a group
   of near duplicates of any size in linear time.
4. A hub's neighbours that are not yet known to be connected are compared in tiles of bounded size: first by
   the Hamming distance of their sketches, then exactly. A tile emits only the links that merge components.
5. The groups are the connected components of the links.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    struct,
)

from dishledger.llm.arrays import (
    Lists,
    list_array,
    mix64,
    lengths_to_offsets,
    build_shingle_sets,
    segment_sums,
    hash_words,
)
from dishledger.llm.parity_sketch import (
    JaccardBound,
    build_folded_sketches,
    hamming_distance,
)
from dishledger.llm.shared_keys import find_shared_keys
from dishledger.llm.steps import (
    Columns,
    hint_no_broadcast,
    select_texts_with_id,
    map_batches,
    map_groups,
    map_slices,
    save,
    slice_batches,
    with_shared_key,
    anti_join_ids,
)
from dishledger.operators.components import component_labels
from dishledger.operators.lookups import prepare_for_skew_join

# Per-document overhead added to the shingle count when sizing tiles, so tiles of tiny documents stay small too.
_DOCUMENT_WEIGHT = 100


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 250_000,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's set contains its distinct shingles of `shingle_words` words, with ASCII letters lowercased; a
    shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least `threshold`.
    A text with no words is never linked, and rows with a null id are skipped. A task holds two tiles of about
    `tile_shingles` in memory at a time; the result does not depend on the tile size.

    `count_links` adds `n_links`, the number of other documents each document is directly linked to. This
    requires a pairwise comparison of all distinct sets in a group.
    """
    texts = select_texts_with_id(docs)
    comparator = _ShingleComparator(shingle_words, JaccardBound(threshold))
    members = _group_identical_sets(texts, comparator)
    hub_edges = _build_hub_edges(_find_shared_block_keys(texts, members, comparator))
    candidate_ids = hint_no_broadcast(
        hub_edges.select(explode(array("hub", "doc_id")).alias("doc_id")).distinct()
    )
    candidates = save(
        texts.join(candidate_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "candidates",
    )

    pairs = hub_edges.join(candidates, "doc_id").join(
        candidates.toDF("hub", "hub_text"), "hub"
    )
    hub_results = map_slices(
        pairs,
        comparator.against_hub,
        "hub long, doc_id long, n_shingles long, linked boolean",
    )
    hub_results = save(hub_results, "verdicts")
    tiled = _replicate_to_tile_pairs(
        _tile_unresolved_neighbourhoods(hub_results, tile_shingles).join(
            candidates, "doc_id"
        )
    )
    tile_links = map_groups(
        tiled,
        ["hub", "low_tile", "high_tile"],
        comparator.across_tiles,
        "a long, b long",
    )
    links = (
        hub_results.filter("linked")
        .selectExpr("hub AS a", "doc_id AS b")
        .union(tile_links)
    )

    labels = component_labels(save(links, "links")).withColumnRenamed(
        "node", "representative"
    )
    groups = members.join(labels, "representative", "left").select(
        "representative",
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
    )
    if count_links:
        groups = _with_link_counts(
            save(groups, "groups"), candidates, comparator, tile_shingles
        )
    return groups.drop("representative")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    known_groups: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each similarity group and all rows with a null id.

    `known_groups` optionally supplies precomputed `component_id` values. Documents that share one are also linked.
    """
    duplicates = find_similarity_groups(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    if known_groups is None:
        return anti_join_ids(docs, duplicates)
    known_members = save(known_groups.select("doc_id", "component_id"), "known-groups")
    min_ids = hint_no_broadcast(
        prepare_for_skew_join(
            known_members.groupBy("component_id").agg(F.min("doc_id").alias("first"))
        )
    )
    known_links = (
        known_members.join(min_ids, "component_id")
        .filter("doc_id != first")
        .select("first", "doc_id")
    )
    labels = component_labels(
        save(
            known_links.union(duplicates.select("component_id", "doc_id")).toDF(
                "a", "b"
            ),
            "links",
        )
    )
    return anti_join_ids(
        docs, labels.filter("node != component").selectExpr("node AS doc_id")
    )


class _ShingleComparator:
    """Executor-side hashing and comparison of shingle sets for batches of documents."""

    def __init__(self, shingle_words: int, bound: JaccardBound):
        if shingle_words < 1:
            raise ValueError("A shingle has at least one word")
        self._shingle_words = shingle_words
        self._bound = bound

    def digests(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        sets = self._sets(docs["text"])
        digest_parts = (
            segment_sums(values, sets.offsets).view(np.int64)
            for values in (sets.values, mix64(sets.values))
        )
        yield [docs["doc_id"], sets.sizes, *digest_parts]

    def cuts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each document's block layout per size band.

        A document belongs to at most two adjacent bands, so the lowest bit of a band is enough to identify it.
        """
        for docs in batches:
            doc_idx, bands, block_counts, spare_counts = self._bound.cuts(
                docs["n_shingles"].to_numpy()
            )
            yield [
                docs["doc_id"].take(doc_idx),
                docs["representative"].take(doc_idx),
                bands & 1,
                block_counts,
                spare_counts,
            ]

    def block_keys(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield block keys and their document ids. Each key's lowest bit is set to the lowest bit of its band."""
        for docs in slice_batches(batches):
            doc_idx, bands, _, keys = self._bound.block_keys(self._sets(docs["text"]))
            tagged_keys = (keys.values.view(np.int64) & ~1) | np.repeat(
                bands & 1, keys.sizes
            )
            yield tagged_keys, np.repeat(docs["doc_id"].to_numpy()[doc_idx], keys.sizes)

    def against_hub(self, pairs: pa.RecordBatch) -> Iterator[Columns]:
        hub_texts = pairs["hub_text"].dictionary_encode()
        sets = self._sets(pairs["text"])
        hub_sets = self._sets(hub_texts.dictionary)
        linked = [
            self._links(sets.at(row), hub_sets.at(hub))
            for row, hub in enumerate(hub_texts.indices.to_pylist())
        ]
        yield [pairs["hub"], pairs["doc_id"], sets.sizes, linked]

    def across_tiles(self, docs: pa.RecordBatch) -> Columns:
        """Return enough links to connect all similar documents across two tiles, or within a single tile."""
        docs = docs.sort_by("tile")
        ids, tiles, labels = (
            docs[name].to_numpy().copy() for name in ("doc_id", "tile", "label")
        )
        low_tile = docs["low_tile"][0].as_py()
        high_tile = docs["high_tile"][0].as_py()
        sets = self._sets(docs["text"])
        sizes = sets.sizes
        sketches = build_folded_sketches(sets)
        high_start = np.searchsorted(tiles, high_tile)
        links = []
        for i in np.flatnonzero(tiles == low_tile):
            start = max(i + 1, high_start)
            is_candidate = hamming_distance(
                sketches[i], sketches[start:]
            ) <= self._bound.max_difference(sizes[i] + sizes[start:])
            for j in start + np.flatnonzero(
                is_candidate & (labels[start:] != labels[i])
            ):
                if labels[j] != labels[i] and self._bound.holds(sets.at(i), sets.at(j)):
                    labels[labels == labels[j]] = labels[i]
                    links.append((ids[i], ids[j]))
        return list(np.array(links, np.int64).reshape(-1, 2).T)

    def count_across_tiles(self, docs: pa.RecordBatch) -> Columns:
        """Count the documents linked to each representative across two tiles, or within a single tile."""
        docs = docs.sort_by("tile")
        tiles = docs["tile"].to_numpy()
        copies = docs["copies"].to_numpy()
        sets = self._sets(docs["text"])
        sizes = sets.sizes
        sketches = build_folded_sketches(sets)
        high_start = np.searchsorted(tiles, docs["high_tile"][0].as_py())
        counts = np.zeros(len(docs), np.int64)
        for i in np.flatnonzero(tiles == docs["low_tile"][0].as_py()):
            start = max(i + 1, high_start)
            is_candidate = hamming_distance(
                sketches[i], sketches[start:]
            ) <= self._bound.max_difference(sizes[i] + sizes[start:])
            linked_idx = [
                j
                for j in start + np.flatnonzero(is_candidate)
                if self._bound.holds(sets.at(i), sets.at(j))
            ]
            counts[i] += copies[linked_idx].sum()
            counts[linked_idx] += copies[i]
        return [docs["doc_id"], counts]

    def _links(self, left: np.ndarray, right: np.ndarray) -> bool:
        pair = Lists(
            np.concatenate([left, right]), lengths_to_offsets([len(left), len(right)])
        )
        is_candidate = hamming_distance(
            *build_folded_sketches(pair)
        ) <= self._bound.max_difference(len(pair.values))
        return bool(is_candidate) and self._bound.holds(left, right)

    def _sets(self, texts: pa.Array) -> Lists:
        return build_shingle_sets(hash_words(texts, lower=True), self._shingle_words)


def _group_identical_sets(
    texts: DataFrame, comparator: _ShingleComparator
) -> DataFrame:
    """Return each document's `n_shingles` and `representative`, the smallest id with the same non-empty set."""
    digest_cols = ["digest_a", "digest_b"]
    digests = map_slices(
        texts,
        comparator.digests,
        "doc_id long, n_shingles long, digest_a long, digest_b long",
    )
    digests = save(digests.dropDuplicates(["doc_id"]), "sets")
    min_ids = (
        digests.filter("n_shingles > 0")
        .groupBy(*digest_cols)
        .agg(F.min("doc_id").alias("first_id"))
    )
    members = digests.join(prepare_for_skew_join(min_ids), digest_cols, "left")
    return save(
        members.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS representative"
        ),
        "members",
    )


def _find_shared_block_keys(
    texts: DataFrame, members: DataFrame, comparator: _ShingleComparator
) -> DataFrame:
    """Return each `key` that a representative shares with another document, with its `band` and that band's `spare`.

    Most keys are unique. They are filtered out as arrays, in tasks of bounded size, and never materialized as rows.
    """
    layouts = map_batches(
        members,
        comparator.cuts,
        "doc_id long, representative long, band long, blocks long, spare long",
    )
    layouts = save(layouts, "cuts")
    shared_keys = find_shared_keys(
        texts,
        comparator.block_keys,
        layouts.selectExpr("coalesce(sum(blocks), 0)").first()[0],
    )
    blocks = shared_keys.selectExpr("key", "owner AS doc_id", "key & 1 AS band")
    # Drop exact duplicates only now, when few rows remain. Doing so earlier would shuffle all texts.
    representative_layouts = hint_no_broadcast(
        layouts.filter("doc_id = representative").select("doc_id", "band", "spare")
    )
    return save(
        blocks.join(representative_layouts, ["doc_id", "band"]).distinct(), "blocks"
    )


def _build_hub_edges(blocks: DataFrame) -> DataFrame:
    """Return (`hub`, `doc_id`) candidate pairs. Any two similar representatives form such a pair or share a hub.

    Uses prefix filtering: every document drops its `spare` keys in the same global order, most frequent first,
    so a similar pair always keeps its rarest shared key.
    """
    shared_keys = with_shared_key(blocks)
    rank_window = Window.partitionBy("doc_id", "band").orderBy(desc("holders"), "key")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_keys.withColumns(
        {
            "rank": dense_rank().over(rank_window),
            "centrality": F.sum("holders").over(full_window),
        }
    )
    bucket_entries = save(
        ranked.filter("rank > spare").select("key", "doc_id", "centrality"), "buckets"
    )
    hubs = bucket_entries.groupBy("key").agg(
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub")
    )
    hub_edges = (
        bucket_entries.join(prepare_for_skew_join(hubs), "key")
        .filter("doc_id != hub")
        .select("hub", "doc_id")
    )
    return save(hub_edges.distinct(), "spokes")


def _tile_unresolved_neighbourhoods(
    hub_results: DataFrame, tile_shingles: int
) -> DataFrame:
    """Hash-partition each hub's neighbours into tiles, skipping hubs whose neighbours are known to be connected.

    Documents with the same `label` are connected. Those with a hub's main label need not be compared with each
    other, and are assigned to the tiles from `open_tiles` up to `tiles`.
    """
    min_linked_hubs = (
        hub_results.filter("linked").groupBy("doc_id").agg(F.min("hub").alias("anchor"))
    )
    labelled = hub_results.join(min_linked_hubs, "doc_id", "left").selectExpr(
        "hub",
        "doc_id",
        f"n_shingles + {_DOCUMENT_WEIGHT} AS weight",
        "IF(linked, hub, coalesce(anchor, doc_id)) AS label",
    )
    labelled = save(labelled, "neighbourhoods")
    label_weights = labelled.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = label_weights.groupBy("hub").agg(
        expr("max(struct(weight, label)).label AS main_label"),
        expr(f"ceil(max(weight) / {tile_shingles}) AS main_tiles"),
        expr(f"ceil((sum(weight) - max(weight)) / {tile_shingles}) AS open_tiles"),
    )
    return labelled.join(
        prepare_for_skew_join(layouts.filter("open_tiles > 0")), "hub"
    ).selectExpr(
        "hub",
        "doc_id",
        "label",
        "IF(label = main_label, open_tiles + pmod(xxhash64(doc_id), main_tiles), pmod(xxhash64(doc_id), open_tiles))"
        " AS tile",
        "open_tiles",
        "open_tiles + main_tiles AS tiles",
    )


def _with_link_counts(
    groups: DataFrame,
    texts: DataFrame,
    comparator: _ShingleComparator,
    tile_shingles: int,
) -> DataFrame:
    """Add `n_links`. Each representative is weighted by its number of copies, and tiles emit only counts."""
    distinct_sets = groups.groupBy(
        col("representative").alias("doc_id"), "component_id", "n_shingles"
    )
    distinct_sets = save(distinct_sets.agg(count("*").alias("copies")), "distinct-sets")
    layouts = distinct_sets.groupBy("component_id").agg(
        count("*").alias("sets"),
        expr(f"ceil(sum(n_shingles + {_DOCUMENT_WEIGHT}) / {tile_shingles}) AS tiles"),
    )
    tiled = distinct_sets.join(
        prepare_for_skew_join(layouts.filter("sets > 1")), "component_id"
    ).join(texts, "doc_id")
    tiled = tiled.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    tiled = tiled.selectExpr(
        "*", "least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"
    )
    schema = "representative long, n_links long"
    counts = map_groups(
        tiled,
        ["component_id", "low_tile", "high_tile"],
        comparator.count_across_tiles,
        schema,
    )
    counts = counts.union(distinct_sets.selectExpr("doc_id", "copies - 1")).groupBy(
        "representative"
    )
    return groups.join(
        prepare_for_skew_join(counts.agg(F.sum("n_links").alias("n_links"))),
        "representative",
    )


def _replicate_to_tile_pairs(docs: DataFrame) -> DataFrame:
    """Replicate each document to every tile pair that includes its tile and needs comparing."""
    replicated = docs.selectExpr(
        "*",
        "explode(sequence(0, IF(tile < open_tiles, tiles, open_tiles) - 1)) AS other",
    )
    return replicated.selectExpr(
        "hub",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
        "tile",
        "doc_id",
        "label",
        "text",
    )
