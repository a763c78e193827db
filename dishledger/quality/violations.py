"""Find source rows that would violate the warehouse's row-level, unique key or foreign key constraints."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dishledger.functions import times
from dishledger.operators.constraints import find_rule_violations, find_duplicate_keys
from dishledger.operators.merge import union_all
from dishledger.plans import current, staging
from dishledger.sources import landing as source
from dishledger.sources import payloads
from dishledger.sources.decoding import Payload, decode, valid
from dishledger.sources.landing import Landing

# Maps each foreign key between the sources to the entity type it references.
FOREIGN_KEY_TARGETS = {
    "order_user": "user",
    "order_restaurant": "restaurant",
    "payment_order": "order",
    "payment_account": "account",
    "line_product": "product",
    "event_rank": "rank",
    "delivery_order": "order",
    "delivery_courier": "courier",
}


def row_rules(landing: Landing) -> DataFrame:
    """Count the invalid snapshot rows, payment lines or menu items per source, record and violated rule."""

    def check_rules(
        table: source.Source, df: DataFrame, rules: Mapping[str, str]
    ) -> DataFrame:
        return find_rule_violations(df, table.position, rules).selectExpr(
            f"'{table.name}' AS source", "*"
        )

    def check_columns(table: source.Source, rules: Mapping[str, str]) -> DataFrame:
        violations = check_rules(table, landing.read(table), rules)
        return violations.groupBy("source", "record_id", "rule").agg(
            F.sum("hits").alias("hits")
        )

    def check_payloads(
        table: source.Source, payload: Payload, rules: Mapping[str, str]
    ) -> DataFrame:
        return check_rules(
            table, decode(landing.read(table), payload), rules
        ).distinct()

    outbox = source.LOYALTY_OUTBOX
    payments = payloads.decode_events(
        landing.read(outbox), payloads.PAYMENT_EVENT
    ).filter("well_formed")
    negative_item_count_sql = "size(filter(menu, item -> item.product_price < 0))"
    return union_all(
        [
            check_columns(source.LOYALTY_RANKS, staging.RANK_VIOLATIONS),
            check_columns(source.LOYALTY_USERS, staging.ACCOUNT_VIOLATIONS),
            check_columns(outbox, staging.EVENT_VIOLATIONS),
            check_rules(
                outbox,
                payments.withColumnRenamed("event_id", "id"),
                {"negative": payloads.NEGATIVE_LINE_COUNT},
            ),
            check_payloads(
                source.RESTAURANT_DOCS,
                payloads.RESTAURANT.only("menu"),
                {"negative": negative_item_count_sql},
            ),
            check_payloads(
                source.ORDER_DOCS, payloads.ORDER_DATE, payloads.ORDER.violations
            ),
            check_payloads(
                source.DELIVERY_FEED,
                payloads.DELIVERY.only("rate"),
                payloads.DELIVERY.violations,
            ),
        ]
    )


def unique_keys(landing: Landing) -> DataFrame:
    """Find duplicate product, sale, courier and delivery keys in the sources, before merging deduplicates them."""

    def get_poll_keys(table: source.Source, payload: Payload) -> DataFrame:
        keyed_records = valid(decode(landing.read(table), payload.only(payload.key)))
        return (
            keyed_records.select("seq", payload.key, "read_ts")
            .distinct()
            .selectExpr(payload.key, times.format_timestamp("read_ts"))
        )

    restaurants = current.get_latest_versions(
        landing.read(source.RESTAURANT_DOCS), payloads.RESTAURANT
    )
    keys_by_check = {
        "product": valid(current.explode_menu_items(restaurants)).selectExpr(
            "product_id", "''"
        ),
        "sale": current.explode_payment_lines(current.payments(landing)).select(
            "order_key", "product_id"
        ),
        "courier": get_poll_keys(source.COURIER_FEED, payloads.COURIER),
        "delivery": get_poll_keys(source.DELIVERY_FEED, payloads.DELIVERY),
    }
    labeled_keys = (
        df.toDF("key_1", "key_2").selectExpr(f"'{name}' AS check_name", "*")
        for name, df in keys_by_check.items()
    )
    return find_duplicate_keys(
        union_all(labeled_keys), ["check_name", "key_1", "key_2"]
    )


def find_foreign_key_violations(landing: Landing) -> DataFrame:
    """Count orphaned rows per foreign key and missing key value.

    Each source is parsed once into primary key and foreign key occurrences. These are partially
    aggregated before the shuffle, so no join is needed and hot keys do not cause skew.
    """
    reference_counts_sql = ", ".join(
        f"'{fk_name}', count_if(link = '{fk_name}')" for fk_name in FOREIGN_KEY_TARGETS
    )
    key_counts = (
        union_all(_iter_key_occurrences(landing))
        .groupBy("kind", "key")
        .agg(
            expr("bool_or(link IS NULL) AS known"),
            expr(f"map({reference_counts_sql}) AS uses"),
        )
    )
    missing_keys = key_counts.filter("NOT known").selectExpr(
        "key", "explode(uses) AS (link, referring_rows)"
    )
    return missing_keys.filter("referring_rows > 0").selectExpr(
        "link", "key AS missing_key", "referring_rows"
    )


def _iter_key_occurrences(landing: Landing) -> Iterator[DataFrame]:
    def read_latest(table: source.Source, payload: Payload) -> DataFrame:
        return current.get_latest_versions(landing.read(table), payload)

    yield _extract_key_occurrences(
        landing.read(source.LOYALTY_RANKS), _primary_key_sql("rank", "id")
    )
    yield _extract_key_occurrences(
        landing.read(source.LOYALTY_USERS), _primary_key_sql("account", "id")
    )
    yield _extract_key_occurrences(
        read_latest(source.USER_DOCS, payloads.USER),
        _primary_key_sql("user", "user_id"),
    )
    yield _extract_key_occurrences(
        read_latest(source.COURIER_FEED, payloads.COURIER),
        _primary_key_sql("courier", "courier_id"),
    )
    yield _extract_key_occurrences(
        read_latest(source.RESTAURANT_DOCS, payloads.RESTAURANT),
        _primary_key_sql("restaurant", "restaurant_id"),
        listed=f"transform({payloads.VALID_MENU}, item -> {_primary_key_sql('product', 'item.product_id')})",
    )
    yield _extract_key_occurrences(
        current.orders(landing),
        _primary_key_sql("order", "order_key"),
        _foreign_key_sql("order_user", "user_id"),
        _foreign_key_sql("order_restaurant", "restaurant_id"),
    )
    yield _extract_key_occurrences(
        current.events(landing, payloads.PAYMENT_EVENT, payloads.RANK_EVENT),
        _foreign_key_sql("payment_order", "order_key"),
        _foreign_key_sql(
            "payment_account",
            f"IF(event_type = '{payloads.PAYMENT_EVENT}', account_id, NULL)",
        ),
        _foreign_key_sql("event_rank", "rank_id"),
        listed=f"transform(lines, line -> {_foreign_key_sql('line_product', 'line.product_id')})",
    )
    yield _extract_key_occurrences(
        current.deliveries(landing),
        _foreign_key_sql("delivery_order", "order_key"),
        _foreign_key_sql("delivery_courier", "courier_id"),
    )


def _primary_key_sql(entity_type: str, key_expr: str) -> str:
    return f"struct('{entity_type}' AS kind, string({key_expr}) AS key, string(NULL) AS link)"


def _foreign_key_sql(fk_name: str, key_expr: str) -> str:
    return f"struct('{FOREIGN_KEY_TARGETS[fk_name]}' AS kind, string({key_expr}) AS key, '{fk_name}' AS link)"


def _extract_key_occurrences(
    df: DataFrame, *key_structs: str, listed: str = "NULL"
) -> DataFrame:
    occurrences_sql = (
        f"concat(array({', '.join(key_structs)}), coalesce({listed}, array()))"
    )
    return df.selectExpr(f"inline({occurrences_sql})").filter("key IS NOT NULL")
