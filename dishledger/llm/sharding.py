"""Shuffle a corpus into a seeded random order and split it into evenly sized shards.

This is the two-pass external shuffle (Rao, 1961; Sandelius, 1962). Records are distributed uniformly across buckets
that fit in memory, each bucket is permuted with Fisher-Yates, and the buckets are concatenated, which makes every
permutation of the corpus equally likely. Records cross the network once, and no Python runs on the executors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from dishledger.llm.steps import hint_no_broadcast, quoted_columns, save
from dishledger.operators.lookups import lookup_table

# Per-record memory overhead, included so that buckets of many tiny records also stay small.
_RECORD_BYTES = 256
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def shuffle_into_shards(
    records: DataFrame, shards: int = 16, seed: int = 0, bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Assign each row of `records` a `shard` and a `slot` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one. Any schema, null values and row sizes are supported, and each
    duplicate row gets its own slot. The order depends only on the row values, `seed`, `shards` and
    `bucket_bytes`, not on the input partitioning. Empty input gives an empty result.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be at least 1")
    fingerprinted_df = _fingerprint_records(records.drop("shard", "slot"), seed)
    fingerprint_stats = save(
        fingerprinted_df.groupBy("fingerprint").agg(
            count("*").alias("copies"), F.sum("size").alias("size")
        ),
        "census",
    )
    n_rows, n_bytes = fingerprint_stats.selectExpr(
        "coalesce(sum(copies), 1)", "coalesce(sum(size), 0)"
    ).first()
    num_buckets = max(shards, n_bytes // bucket_bytes + 1)
    bucket_sql = f"int(pmod(xxhash64(fingerprint, copy), {num_buckets})) AS bucket"

    bucket_sizes = save(
        _explode_copies(fingerprint_stats)
        .selectExpr(bucket_sql)
        .groupBy("bucket")
        .agg(count("*").alias("n")),
        "buckets",
    )
    bucket_offsets = bucket_sizes.selectExpr(
        "*", "sum(n) OVER (ORDER BY bucket) - n AS start"
    )
    permutations = fisher_yates(
        bucket_offsets.repartitionById(num_buckets, "bucket"), seed
    )

    bucketed_df = (
        _with_copy_index(fingerprinted_df, fingerprint_stats)
        .selectExpr("*", bucket_sql)
        .repartitionById(num_buckets, "bucket")
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("fingerprint", "copy"))
        - 1
    )
    joined_df = bucketed_df.withColumn("step", index_in_bucket).join(
        hint_no_broadcast(permutations), "bucket"
    )
    return (
        joined_df.selectExpr("record", "start + places[step] AS position")
        .selectExpr("*", f"int(position * {shards} DIV {n_rows}) AS shard")
        .selectExpr(
            "record.*",
            "shard",
            f"position - (shard * {n_rows}L + {shards - 1}) DIV {shards} AS slot",
        )
    )


def write_shards(
    records: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 64 << 20,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new `path` as Parquet partitioned by shard, and read it back.

    Each bucket is written by a separate task. Reading a shard's files in name order yields its rows in slot order.
    """
    sharded_df = shuffle_into_shards(records, shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written_df = records.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.select(quoted_columns(sharded_df))


def fisher_yates(buckets_df: DataFrame, seed: int) -> DataFrame:
    """Add `places` to each `bucket` of `n` records: the final position of each record after a Fisher-Yates shuffle.

    Step `i` swaps record `i` with the record at a random position from 0 to `i`. SQL would copy the whole array for
    each swap, so the swaps are traced instead. A record stays in place until a later step `j` selects its position,
    which moves it to position `j`, and so on. Pointer doubling resolves all of these chains at once.
    """
    swap_target_sql = f"pmod(xxhash64({seed}L, bucket, {{0}}), {{0}} + 1)".format
    # A visit is a write to a position at a given step, encoded as position * n + step. Each step makes up to two.
    visits_sql = f"transform(steps, i -> {swap_target_sql('i')} * n + i), transform(steps, i -> i * n + i)"
    occupancy_sql = "struct(v DIV n AS place, v % n AS step, IF(next DIV n = v DIV n, next % n, NULL) AS moved_to)"
    initial_pointers_sql = "transform(filter(stays, s -> s.place = s.step), s -> coalesce(s.moved_to, s.place))"
    insertions_sql = f"transform(filter(stays, s -> s.place = {swap_target_sql('s.step')}), s -> struct(s.step, s.place, s.moved_to))"
    permutation_sql = f"""aggregate(
        sequence(0, int(log2(n))), {initial_pointers_sql},
        (moves, doubling) -> transform(moves, place -> moves[int(place)]),
        ends -> transform(sort_array({insertions_sql}), s -> coalesce(ends[int(s.moved_to)], s.place)))"""
    return (
        buckets_df.selectExpr("*", "sequence(0L, n - 1) AS steps")
        .selectExpr("*", f"sort_array(array_union({visits_sql})) AS visits")
        .selectExpr(
            "*",
            f"zip_with(visits, slice(visits, 2, size(visits)), (v, next) -> {occupancy_sql}) AS stays",
        )
        .selectExpr(*buckets_df.columns, f"{permutation_sql} AS places")
    )


def _fingerprint_records(records: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a `record` struct, with a seeded `fingerprint` and its estimated `size` in memory.

    Rows with equal fingerprints count as duplicates. It uses 128 bits, since 64 would collide at a few billion rows.
    """
    values = [
        (
            to_json(column, _LOSSLESS_JSON_OPTIONS)
            if isinstance(field.dataType, _NESTED_TYPES)
            else column
        )
        for column, field in zip(quoted_columns(records), records.schema)
    ]
    lengths = [
        coalesce(octet_length(value.cast("string")), lit(-1)).cast("long")
        for value in values
    ]
    hash_halves = (
        xxhash64(lit(f"{seed} {half}"), *values, *lengths).alias(half)
        for half in ("high", "low")
    )
    return records.select(
        struct("*").alias("record"),
        struct(*hash_halves).alias("fingerprint"),
        sum(lengths, lit(_RECORD_BYTES)).alias("size"),
    )


def _with_copy_index(
    fingerprinted_df: DataFrame, fingerprint_stats: DataFrame
) -> DataFrame:
    """Add a `copy` index as a salt, so heavily duplicated rows spread across all buckets instead of causing skew."""
    duplicate_counts = lookup_table(
        fingerprint_stats.filter("copies > 1").select("fingerprint", "copies")
    )
    unique_df = fingerprinted_df.join(
        duplicate_counts, "fingerprint", "left_anti"
    ).selectExpr("record", "fingerprint", "0L AS copy")
    representatives_df = (
        fingerprinted_df.join(duplicate_counts, "fingerprint")
        .groupBy("fingerprint", "copies")
        .agg(first("record").alias("record"))
    )
    return unique_df.unionByName(
        _explode_copies(representatives_df).select(unique_df.columns)
    )


def _explode_copies(counts_df: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Explode each row into `copies` rows indexed by `copy`. Large counts are split into chunks across tasks."""
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {chunk_size})) AS first_copy"
    )
    repartitioned_df = chunks_df.repartition(
        counts_df.sparkSession.sparkContext.defaultParallelism,
        "fingerprint",
        "first_copy",
    )
    return repartitioned_df.selectExpr(
        "*",
        f"explode(sequence(first_copy, least(first_copy + {chunk_size}, copies) - 1)) AS copy",
    )
