"""Tests for the source connectors using in-process fakes. No server runs, and the URL and token are dummy values."""

import io
import json
import uuid
from datetime import timedelta

import pytest
from pyspark.errors import PythonException

from dishledger.queries import layers
from dishledger.sources import landing as source
from dishledger.sources import paged
from dishledger.sources.documents import ConnectorStore, JsonExport
from dishledger.sources.extract import PollOptions, extract_sources, summarize_poll
from dishledger.sources.relational import JdbcDatabase
from dishledger.warehouse import tables
from dishledger.warehouse.load import load_warehouse
from tests.builders import at
from tests.comparison import assert_same_rows, explain_plan, to_rows

AS_OF = at("2024-04-01 00:00:00")


def make_page_fetcher(record_count: int) -> paged.PageFetcher:
    def fetch(endpoint, params):
        offsets = range(record_count)[params["offset"] :][: params["limit"]]
        return [
            json.dumps({"_id": f"c{offset}", "delivery_id": f"d{offset}", **params})
            for offset in offsets
        ]

    return fetch


@pytest.fixture
def database(spark, tmp_path):
    """Create the loyalty tables in memory with Spark's bundled Derby. Yield the database and a function to run SQL."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    execute = connection.createStatement().execute
    execute(
        "CREATE TABLE ranks (id INT, name VARCHAR(9), bonus_percent NUMERIC(9,2), min_payment_threshold INT)"
    )
    execute("CREATE TABLE users (id INT, order_user_id VARCHAR(9), unused INT)")
    execute(
        "CREATE TABLE outbox (id BIGINT, event_ts TIMESTAMP, event_type VARCHAR(20), event_value VARCHAR(99))"
    )
    execute("INSERT INTO ranks VALUES (1, 'First', 2.5, 0)")
    execute("INSERT INTO users VALUES (1, 'u1', 0), (2, NULL, 0)")
    for event_id in range(1, 21):
        execute(
            f"INSERT INTO outbox VALUES ({event_id}, '2024-03-10 02:30:00', 'ping', '{{}}')"
        )
    yield JdbcDatabase(url, connections=4), execute
    connection.close()


def test_jdbc_cursor_range_is_read_in_parallel_with_filter_pushdown(spark, database):
    loyalty_db, execute = database
    events_df = loyalty_db.read(spark, "outbox", after_id=8)
    execute("INSERT INTO outbox (id) VALUES (21)")
    assert_same_rows(
        events_df.select("id", "event_ts"),
        [(event_id, at("2024-03-10 02:30:00")) for event_id in range(9, 21)],
    )
    assert "numPartitions=4" in explain_plan(
        events_df
    ) and "GreaterThanOrEqual(ID,9)" in explain_plan(events_df)
    assert loyalty_db.read(spark, "outbox", after_id=21).isEmpty()


def test_typed_documents_serialize_to_json_with_utc_timestamps_and_nulls(
    spark, tmp_path
):
    timestamps_expr = "explode(array(TIMESTAMP '2024-03-24 00:00:00Z', TIMESTAMP '2024-03-24 00:00:01.5Z')) AS update_ts"
    spark.sql(
        f"SELECT 'u1' AS _id, string(NULL) AS name, {timestamps_expr}"
    ).write.parquet(str(tmp_path / "users"))
    store = ConnectorStore("parquet", {"path": f"{tmp_path}/{{collection}}"})
    bodies = to_rows(
        store.changed_since(spark, "users", at("2024-03-24")).select("body")
    )
    assert bodies == [('{"_id":"u1","name":null,"update_ts":"2024-03-24 00:00:01"}',)]


def test_raw_json_column_preserves_rare_fields(spark, tmp_path):
    body = '{"_id": "u1", "update_ts": "2024-03-25 00:00:00", "rare": {"deep": 1.10}}'
    spark.sql(f"SELECT 'u1' AS _id, '{body}' AS raw").write.parquet(
        str(tmp_path / "users")
    )
    store = ConnectorStore(
        "parquet", {"path": f"{tmp_path}/{{collection}}"}, json_column="raw"
    )
    assert to_rows(
        store.changed_since(spark, "users", at("2024-03-24")).select("body")
    ) == [(body,)]


def test_initial_poll_with_extended_lookback_loads_month_old_user(
    spark, database, tmp_path
):
    user = {
        "_id": "u1",
        "name": "Old Hand",
        "login": "old",
        "update_ts": "2024-03-01 00:00:00",
    }
    for collection in ("users", "restaurants", "orders"):
        (tmp_path / collection).write_text(json.dumps(user))
    landing_dir = str(tmp_path / "landing")
    source_systems = (database[0], JsonExport(str(tmp_path)), make_page_fetcher(1))
    extract_sources(
        spark,
        landing_dir,
        AS_OF,
        *source_systems,
        PollOptions(document_days=40, delivery_days=None),
    )
    snapshot = load_warehouse(
        spark,
        landing_dir,
        str(tmp_path / "warehouse"),
        ["dim_users", "stg_deliveries"],
        40,
    )
    assert to_rows(snapshot.read(tables.DIM_USERS).select("user_name")) == [
        ("Old Hand",)
    ]
    assert "from" not in json.loads(
        snapshot.read(tables.STG_DELIVERIES).first().object_value
    )


@pytest.mark.parametrize(
    "count, readers", [(0, 2), (49, 1), (50, 3), (101, 2), (1000, 7)]
)
def test_pagination_reads_each_record_exactly_once(spark, count, readers):
    rows = to_rows(paged.read_couriers(spark, make_page_fetcher(count), readers))
    actual = [(offset, page, json.loads(body)["_id"]) for offset, page, body in rows]
    assert sorted(actual) == [
        (offset, offset // 50, f"c{offset}") for offset in range(count)
    ]


def test_all_page_requests_use_same_time_window(spark):
    requests = [
        json.loads(body)
        for *_, body in to_rows(
            paged.read_deliveries(spark, make_page_fetcher(120), AS_OF, 2)
        )
    ]
    assert {(request["from"], request["to"]) for request in requests} == {
        ("2024-03-25 00:00:00", "2024-04-01 00:00:00")
    }


def test_single_page_failure_fails_entire_read(spark):
    base_fetcher = make_page_fetcher(500)

    def fetch(endpoint, params):
        if params["offset"] == 150:
            raise TimeoutError
        return base_fetcher(endpoint, params)

    with pytest.raises(PythonException, match="TimeoutError"):
        paged.read_couriers(spark, fetch, 2).count()


def test_http_fetcher_splits_page_and_preserves_raw_json(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (
            "https://couriers.invalid/couriers?offset=0",
            30,
        )
        assert request.get_header("Token") == "made-up"
        return io.BytesIO(' [ {"tip": 1.10, "name": "Я], "} ,\n null ] '.encode())

    monkeypatch.setattr(paged, "urlopen", fake_urlopen)
    fetcher = paged.HttpPageFetcher("https://couriers.invalid", {"Token": "made-up"})
    assert fetcher("couriers", {"offset": 0}) == [
        '{"tip": 1.10, "name": "Я], "}',
        "null",
    ]
    assert "made-up" not in repr(fetcher)


@pytest.mark.parametrize(
    "text", ["gateway timeout", '{"error": "slow down"}', '[{"_id": "c1"}']
)
def test_error_response_is_not_treated_as_last_page(text):
    with pytest.raises(paged.PageError):
        paged.split_page(text)


def test_incremental_extraction_from_source_systems_to_staging(
    spark, database, tmp_path
):
    loyalty_db, execute = database
    update_ts_by_id = {
        "exactly eight days old": "2024-03-24T00:00:00Z",
        "recent": "2024-03-31T10:00:00.5Z",
    }
    documents = [
        json.dumps({"_id": {"$oid": doc_id}, "update_ts": {"$date": ts}})
        for doc_id, ts in update_ts_by_id.items()
    ]
    for collection in ("users", "restaurants", "orders"):
        (tmp_path / collection).write_text("\n".join(documents))
    landing_dir = str(tmp_path / "landing")
    second_poll_ts = AS_OF + timedelta(minutes=15)

    extract_sources(
        spark,
        landing_dir,
        AS_OF,
        loyalty_db,
        JsonExport(str(tmp_path)),
        make_page_fetcher(60),
    )
    execute("INSERT INTO outbox VALUES (25, '2024-04-01 00:01:00', 'ping', '{}')")
    (tmp_path / "users").write_text(documents[1].replace("10:00:00", "11:00:00"))
    for _ in range(2):
        extract_sources(
            spark,
            landing_dir,
            second_poll_ts,
            loyalty_db,
            JsonExport(str(tmp_path)),
            make_page_fetcher(2),
        )

    summary_df = summarize_poll(source.Landing(spark, landing_dir)).select(
        "source", "records", "last_position"
    )
    expected = [
        ("loyalty_ranks", 2, 1),
        ("loyalty_users", 4, 2),
        ("loyalty_outbox", 21, 25),
    ]
    expected += [("user_docs", 2, 2), ("restaurant_docs", 1, 1), ("order_docs", 1, 1)]
    assert_same_rows(
        summary_df, expected + [("courier_feed", 62, 62), ("delivery_feed", 62, 62)]
    )
    couriers_df = layers.stg_couriers(spark, landing_dir).drop("object_value")
    assert_same_rows(
        couriers_df, [("c0", 61, second_poll_ts), ("c1", 62, second_poll_ts)]
    )
