import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from dishledger.operators import constraints, merge, ordering
from dishledger.operators.components import connected_components
from dishledger.operators.lookups import as_of_join, split_at_first_unresolved
from dishledger.reports.baskets import find_frequent_pairs
from tests.brute_force.reports import components, frequent_pairs
from tests.brute_force.sources import group_by
from tests.comparison import assert_same_rows, make_df, to_rows

NULLABLE_INTS = st.none() | st.integers(0, 3)
BATCHES = st.lists(
    st.tuples(st.integers(0, 5), NULLABLE_INTS, NULLABLE_INTS), max_size=12
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(BATCHES, BATCHES)
def test_batch_upsert_matches_row_by_row_upsert(spark, first_batch, second_batch):
    def deduplicate(batch):
        df = make_df(
            spark,
            [(*row, seq) for seq, row in enumerate(batch)],
            "key int, fixed int, revised int, seq int",
        )
        return merge.deduplicate_by_key(df, ["key"], ["seq"], first=["fixed"]).drop(
            "seq"
        )

    expected = {}
    for key, fixed, revised in first_batch + second_batch:
        expected[key] = (key, expected.get(key, (key, fixed))[1], revised)
    merged_df = merge.upsert(
        deduplicate(first_batch), deduplicate(second_batch), ["key"], fixed=["fixed"]
    )
    assert_same_rows(
        merged_df.select("key", "fixed", "revised"), list(expected.values())
    )


def test_updates_can_set_null_or_add_a_column_but_never_insert(spark):
    target_df = make_df(spark, [(1, "a"), (2, "b")], "key int, name string")
    updates_df = make_df(spark, [(2, None), (3, "c")], "key int, name string")
    assert_same_rows(
        merge.update(target_df, updates_df, ["key"]), [(1, "a"), (2, None)]
    )
    assert to_rows(
        merge.get_updated_rows(target_df, updates_df.toDF("key", "added"), ["key"])
    ) == [(2, "b", None)]


def test_constraint_checks(spark):
    df = make_df(spark, [(1, -1), (1, None), (2, 7)], "id int, parent int")
    violations_df = constraints.find_rule_violations(
        df, "id", {"negative": "parent < 0", "required": "parent IS NULL"}
    )
    assert_same_rows(violations_df, [(1, "negative", 1), (1, "required", 1)])
    assert to_rows(constraints.find_duplicate_keys(df, ["id"])) == [(1, 2)]
    assert to_rows(
        constraints.find_orphan_keys(df, make_df(spark, [(7,)], "parent int"), "parent")
    ) == [(-1,)]


@pytest.mark.parametrize(
    "misses, ready", [("id IN (3, 7)", 3), ("id = 0", 0), ("false", 10)]
)
def test_queue_is_split_at_first_unresolved_row(spark, misses, ready):
    queue = split_at_first_unresolved(spark.range(10), "id", misses)
    assert sorted(to_rows(queue.ready)) == [(position,) for position in range(ready)]
    assert sorted(to_rows(queue.waiting)) == [
        (position,) for position in range(ready, 10)
    ]


@pytest.fixture
def skewed_rows():
    """Return rows with one hot key and a run of nulls long enough to fill entire range partitions."""
    rng = random.Random(2)
    keys = ["hot"] * 12 + ["", "a", "m", "z"]
    return [
        (rng.choice(keys), time, None if 100 < time < 400 else rng.randrange(-9, 9))
        for time in range(600)
    ]


def test_running_aggregates_span_partition_boundaries(spark, many_slices, skewed_rows):
    sorted_df = ordering.sort_into_range_partitions(
        make_df(spark, skewed_rows, "key string, time int, value int"),
        ["key"],
        ["time"],
    )
    partition_sizes = [
        size for (size,) in to_rows(sorted_df.groupBy("_slice").count().select("count"))
    ]
    assert max(partition_sizes) < len(skewed_rows) / 8

    agg_funcs = (ordering.total, ordering.highest, ordering.latest, ordering.previous)
    aggs = {func.__name__: func("value") for func in agg_funcs}
    expected = []
    for rows in group_by(skewed_rows, lambda row: row[0]).values():
        seen = []
        for _, time, value in rows:
            previous = seen[-1] if seen else None
            seen += [] if value is None else [value]
            expected.append(
                (
                    time,
                    sum(seen),
                    max(seen, default=None),
                    seen[-1] if seen else None,
                    previous,
                )
            )
    assert_same_rows(
        ordering.add_running_aggregates(sorted_df, ["key"], **aggs).select(
            "time", *aggs
        ),
        expected,
    )


def test_rows_are_numbered_without_gaps(spark, many_slices):
    numbered_df = ordering.add_row_numbers(
        spark.range(1000).repartition(5), [desc("id")], "number", start=2**40
    )
    assert sorted(to_rows(numbered_df)) == [
        (key, 2**40 + 999 - key) for key in range(1000)
    ]


def test_as_of_join_matches_latest_state_at_or_before_each_row(
    spark, many_slices, skewed_rows
):
    history = [
        (key, time, value) for key, time, value in skewed_rows if time % 90 == 30
    ]
    probes = [(key, time // 30 * 30, time) for key, time, _ in skewed_rows]
    joined_df = as_of_join(
        make_df(spark, probes, "key string, time int, probe int"),
        make_df(spark, history, "key string, time int, value int"),
        ["key"],
        ["time"],
    )
    expected = [
        (
            key,
            time,
            probe,
            [
                None,
                *(
                    value
                    for k, valid_from, value in history
                    if k == key and valid_from <= time
                ),
            ][-1],
        )
        for key, time, probe in probes
    ]
    assert_same_rows(joined_df, expected)


def test_connected_components_of_long_chains_star_and_isolated_nodes(spark):
    shuffled = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(50, 70)),
        *((199, leaf) for leaf in range(100, 199)),
        (45, 45),
    ]
    components_df = connected_components(
        spark.range(200).toDF("node"), make_df(spark, edges, "a bigint, b bigint")
    )
    expected = [
        (node, *component) for node, component in components(range(200), edges).items()
    ]
    assert_same_rows(
        components_df.select("node", "component", "component_size"), expected
    )


def test_frequent_pairs_do_not_truncate_large_baskets(spark):
    rng = random.Random(4)
    baskets = [
        set(rng.sample(range(30), rng.choice([1, 2, 3, 4, 4, 9, 20])))
        for _ in range(40)
    ]
    lines = [
        (f"o{order}", product, 1)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, lines, "order_key string, product_id int, quantity int"),
        block_size=4,
    )
    assert_same_rows(pairs_df, frequent_pairs(baskets))


def test_frequent_pairs_avoid_pair_explosion_for_two_huge_baskets(spark):
    products_df = spark.range(100_000).toDF("product_id")
    order_keys_expr = (
        "array('huge', 'also huge', string(IF(product_id < 2, 0, product_id)))"
    )
    lines_df = products_df.selectExpr(
        f"explode({order_keys_expr}) AS order_key", "product_id", "1 AS quantity"
    )
    assert [row[:3] for row in to_rows(find_frequent_pairs(lines_df))] == [(0, 1, 3)]
