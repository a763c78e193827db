"""Recommend products that a loyalty account has not purchased yet.

Products are grouped into families by co-occurrence in orders. Each account is recommended the most
popular products of the families it buys from. There is no all-pairs comparison of accounts or
products, so the cost scales linearly with the number of purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from dishledger.files import materialize
from dishledger.operators.lookups import lookup_table, prepare_for_skew_join
from dishledger.operators.merge import without_keys
from dishledger.operators.ordering import (
    add_running_aggregates,
    sort_into_range_partitions,
    top_n_per_group,
    total,
)

# Every product also belongs to this catch-all family. Its low weight makes it a fallback for short lists.
_ALL_PRODUCTS = "all"
_ALL_PRODUCTS_WEIGHT = 0.01
_RANKS_PER_BLOCK = 1000


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` unpurchased products per account, given rows of (account_id, order_key, product_id).

    A product's score is the family's share of the account's purchases multiplied by the product's
    share of the family's buyers.
    """
    purchases = materialize(purchases)
    purchase_counts = materialize(
        purchases.groupBy("account_id", "product_id").agg(F.count("*").alias("times"))
    )
    product_families = materialize(_assign_product_families(purchases, purchase_counts))
    candidates = _lookup_candidate_products(
        materialize(_get_candidate_ranks(purchase_counts, product_families, count)),
        materialize(_rank_family_products(product_families)),
    )
    scored = candidates.groupBy("account_id", "product_id").agg(
        expr("max(affinity * popularity) AS score")
    )
    unpurchased = without_keys(scored, purchase_counts, ["account_id", "product_id"])
    top_products = top_n_per_group(
        unpurchased, ["account_id"], [desc("score"), "product_id"], count
    )
    return top_products.selectExpr(
        "account_id AS user_id", "position", "product_id", "score"
    )


def _lookup_candidate_products(
    candidate_ranks: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Join each candidate rank to its product.

    Every account needs the top ranks of the catch-all family, so that short list is broadcast to avoid skew.
    """
    is_global_top = expr(f"family = '{_ALL_PRODUCTS}' AND rank <= {_RANKS_PER_BLOCK}")
    global_top = candidate_ranks.filter(is_global_top).join(
        broadcast(ranked_products.filter(is_global_top)), ["family", "rank"]
    )
    return global_top.unionByName(
        candidate_ranks.filter(~is_global_top).join(ranked_products, ["family", "rank"])
    )


def _assign_product_families(
    purchases: DataFrame, purchase_counts: DataFrame
) -> DataFrame:
    """Assign each product to the family of its most frequent anchor, and to the catch-all family.

    An order's anchor is its most popular product.
    """
    buyer_counts = lookup_table(
        purchase_counts.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    anchors = (
        purchases.join(buyer_counts, "product_id")
        .groupBy("order_key")
        .agg(expr("max(struct(buyers, product_id)) AS anchor"))
    )
    families = (
        purchases.join(prepare_for_skew_join(anchors), "order_key")
        .groupBy("product_id", "anchor")
        .count()
        .groupBy("product_id")
        .agg(
            expr(
                "concat('near ', max(struct(count, anchor)).anchor.product_id) AS own_family"
            )
        )
    )
    return families.join(buyer_counts, "product_id").selectExpr(
        "product_id",
        "buyers",
        f"explode(array(own_family, '{_ALL_PRODUCTS}')) AS family",
    )


def _rank_family_products(product_families: DataFrame) -> DataFrame:
    """Return each family's products with their 1-based `rank` and their share of the family's buyers."""
    partitioned = sort_into_range_partitions(
        product_families, ["family"], [desc("buyers"), "product_id"]
    )
    family_totals = product_families.groupBy("family").agg(
        F.sum("buyers").alias("family_buyers")
    )
    ranked = add_running_aggregates(partitioned, ["family"], rank=total("1")).join(
        prepare_for_skew_join(family_totals), "family"
    )
    return ranked.selectExpr(
        "family", "rank", "product_id", "buyers / family_buyers AS popularity"
    )


def _get_candidate_ranks(
    purchase_counts: DataFrame, product_families: DataFrame, count: int
) -> DataFrame:
    """Return the product ranks to look up for each account and family.

    If an account has purchased n products of a family, its top `count` unpurchased ones are within the first
    n + `count` ranks, so no candidate is missed. Long ranges are split into blocks and rebalanced across tasks.
    """
    account_families = (
        purchase_counts.join(product_families, "product_id")
        .groupBy("account_id", "family")
        .agg(F.sum("times").alias("in_family"), expr(f"count(*) + {count} AS depth"))
    )
    account_totals = purchase_counts.groupBy("account_id").agg(
        F.sum("times").alias("overall")
    )
    blocks = account_families.join(
        prepare_for_skew_join(account_totals), "account_id"
    ).selectExpr(
        "account_id",
        "family",
        "depth",
        f"IF(family = '{_ALL_PRODUCTS}', {_ALL_PRODUCTS_WEIGHT}, in_family / overall) AS affinity",
        f"explode(sequence(1, depth, {_RANKS_PER_BLOCK})) AS first_rank",
    )
    ranks_sql = (
        f"sequence(first_rank, least(depth, first_rank + {_RANKS_PER_BLOCK - 1}))"
    )
    return blocks.hint("rebalance").selectExpr(
        "account_id", "family", "affinity", f"explode({ranks_sql}) AS rank"
    )
