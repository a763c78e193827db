"""Reports based on connected components: linked user profiles and delivery zones."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dishledger.files import materialize
from dishledger.operators.components import connected_components
from dishledger.operators.lookups import prepare_for_skew_join
from dishledger.operators.merge import with_keys


def group_linked_users(user_versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group users that are transitively connected by any login or loyalty account they have ever shared.

    Logins are trimmed and ASCII-lowercased before comparison. Users sharing a login or account are each
    linked to the smallest user ID among them rather than pairwise, so the edge count grows linearly.
    """
    normalized_login_sql = f"translate(trim(user_login), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    logins = materialize(
        user_versions.selectExpr(
            "user_id", f"{normalized_login_sql} AS login"
        ).distinct()
    )
    users = logins.select("user_id").distinct()
    account_holders = with_keys(
        accounts.selectExpr("order_user_id AS user_id", "id"),
        prepare_for_skew_join(users),
        ["user_id"],
    )
    identifiers = (
        logins.filter("login != ''")
        .selectExpr("user_id", "concat('login:', login) AS shared")
        .union(
            account_holders.selectExpr("user_id", "concat('account:', id) AS shared")
        )
    )
    min_user_ids = identifiers.groupBy("shared").agg(F.min("user_id").alias("b"))
    edges = identifiers.join(prepare_for_skew_join(min_user_ids), "shared").selectExpr(
        "user_id AS a", "b"
    )
    components = connected_components(users.toDF("node"), edges)
    return components.selectExpr(
        "node AS user_id", "component AS group_id", "component_size AS group_size"
    )


def assign_delivery_zones(
    delivered_orders: DataFrame, min_deliveries: int = 2, min_percent: int = 5
) -> DataFrame:
    """Assign each courier and restaurant to a delivery zone using connected components.

    A courier and a restaurant are connected if they share at least `min_deliveries` deliveries, and
    those make up at least `min_percent` percent of each one's total.
    """
    pairs = delivered_orders.selectExpr(
        "concat('courier:', courier_id) AS a",
        "concat('restaurant:', restaurant_id) AS b",
    )
    pair_counts = materialize(pairs.groupBy("a", "b").agg(count("*").alias("shared")))
    endpoints = pair_counts.selectExpr("explode(array(a, b)) AS node", "shared")
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("shared").alias("deliveries"))
    )
    edges = (
        pair_counts.filter(f"shared >= {min_deliveries}")
        .join(nodes.toDF("a", "of_courier"), "a")
        .join(nodes.toDF("b", "of_restaurant"), "b")
        .filter(f"shared * 100 >= greatest(of_courier, of_restaurant) * {min_percent}")
    )
    return connected_components(nodes, edges).selectExpr(
        "substring_index(node, ':', 1) AS kind",
        "substring(node, instr(node, ':') + 1) AS member_id",
        "component AS zone_id",
        "component_size AS zone_size",
    )
