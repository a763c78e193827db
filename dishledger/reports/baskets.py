"""Market basket analysis: find products that are frequently ordered together.

Enumerating every pair in every basket would let one very large basket skew the job. The counts here are
exact, but pairs are generated only if they can still reach the minimum support:

* A product below the minimum support cannot be in a frequent pair, so it is pruned.
* Two products that share n baskets still share one after each defers its n - 1 largest. Deferred baskets are
  therefore not expanded into pairs; they are only checked for the candidate pairs found in other baskets. This is
  the prefix filter of Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins" (2006).
* The remaining items of a large basket are hashed into blocks to spread pair generation across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc

from dishledger.files import materialize
from dishledger.operators.lookups import lookup_table
from dishledger.operators.merge import with_keys
from dishledger.operators.ordering import top_n_per_group

_PAIR_KEY = ["product_a", "product_b"]


def find_frequent_pairs(
    lines: DataFrame, min_support: int = 3, block_size: int = 64
) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_support` orders, with their support and lift.

    Baskets with more than `block_size` products are treated as large. This affects only the plan, not the result.
    """
    items = materialize(lines.filter("quantity > 0").select("order_key", "product_id"))
    basket_sizes = materialize(
        items.groupBy("order_key").agg(count("*").alias("basket_size"))
    )
    large_baskets = basket_sizes.filter(f"basket_size > {block_size}")
    items = items.join(large_baskets, "order_key", "left")
    large_basket_items = items.filter("basket_size IS NOT NULL")
    products = _find_frequent_products(items, large_basket_items, min_support)

    prefix_items = items.join(products, "product_id").filter(
        "NOT array_contains(set_aside, order_key)"
    )
    pairs = _count_pairs(prefix_items, block_size)
    for side in ("a", "b"):
        pairs = pairs.join(
            products.toDF(f"product_{side}", f"baskets_{side}", f"set_aside_{side}"),
            f"product_{side}",
        )
    candidates = materialize(
        pairs.selectExpr("*", "array_union(set_aside_a, set_aside_b) AS unchecked")
        .filter(f"together + size(unchecked) >= {min_support}")
        .drop("set_aside_a", "set_aside_b")
    )

    pair_counts = candidates.join(
        _count_deferred_pairs(candidates, large_basket_items), _PAIR_KEY, "left"
    ).selectExpr(
        *_PAIR_KEY,
        "together + coalesce(also_together, 0) AS together",
        "baskets_a",
        "baskets_b",
    )
    total_baskets = basket_sizes.select(count("*")).scalar()
    lift = (
        col("together").cast("double")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pair_counts.filter(f"together >= {min_support}").withColumn("lift", lift)


def _find_frequent_products(
    items: DataFrame, large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Return each product that meets `min_support`, with its basket count and its deferred large baskets."""
    counts = (
        items.groupBy("product_id")
        .agg(count("*").alias("baskets"))
        .filter(f"baskets >= {min_support}")
    )
    largest_baskets = top_n_per_group(
        large_basket_items,
        ["product_id"],
        [desc("basket_size"), "order_key"],
        min_support - 1,
    )
    deferred_baskets = largest_baskets.groupBy("product_id").agg(
        collect_list("order_key").alias("set_aside")
    )
    products = counts.join(deferred_baskets, "product_id", "left")
    return lookup_table(
        products.selectExpr(
            "product_id", "baskets", "coalesce(set_aside, array()) AS set_aside"
        )
    )


def _count_pairs(items: DataFrame, block_size: int) -> DataFrame:
    num_blocks_expr = f"ceil(coalesce(basket_size, 1) / {block_size})"
    items = materialize(
        items.selectExpr("order_key", "product_id", f"{num_blocks_expr} AS blocks")
    )
    left = items.selectExpr(
        "order_key",
        "product_id AS product_a",
        "pmod(hash(product_id), blocks) AS block",
    )
    right = items.selectExpr(
        "order_key",
        "product_id AS product_b",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    pairs = left.join(right, ["order_key", "block"]).filter("product_a < product_b")
    return pairs.groupBy(*_PAIR_KEY).agg(count("*").alias("together"))


def _count_deferred_pairs(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    pair_baskets = candidates.selectExpr(*_PAIR_KEY, "explode(unchecked) AS order_key")
    for product_col in _PAIR_KEY:
        pair_baskets = with_keys(
            pair_baskets,
            large_basket_items.withColumnRenamed("product_id", product_col),
            ["order_key", product_col],
        )
    return pair_baskets.groupBy(*_PAIR_KEY).agg(count("*").alias("also_together"))
