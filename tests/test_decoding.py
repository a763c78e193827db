"""Tests for strict payload decoding. The malformed payloads are synthetic."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishledger.functions import extended_json, json_fields
from dishledger.sources import payloads
from dishledger.sources.decoding import Field, Payload, decode
from tests.brute_force import sources as plain
from tests.brute_force.loads import unwrapped
from tests.builders import at, make_payment_line
from tests.comparison import make_df, to_rows

FIELD_CASES = {
    json_fields.text: {
        '""': "",
        '" é\\n"': " é\n",
        '"5"': "5",
        "5": None,
        "true": None,
        "null": None,
        "{}": None,
    },
    json_fields.integer: {
        "5": 5,
        "-0": 0,
        "5.0": None,
        '"5"': None,
        "true": None,
        "2147483648": None,
    },
    json_fields.bigint: {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e3": None},
    json_fields.money: {
        "0.000005": Decimal("0.00001"),
        "-0.000005": Decimal("-0.00001"),
        "1.5e2": Decimal(150),
        "99999999999999.99999": Decimal("99999999999999.99999"),
        "99999999999999.999995": None,
        "1e400": None,
        '"1.5"': None,
        "false": None,
        "[1]": None,
    },
    json_fields.cents_or_zero: {"2.675": Decimal("2.68"), "null": None, '"3"': None},
    json_fields.time: {
        '"2024-03-10 02:30:00"': at("2024-03-10 02:30:00"),
        '"2023-02-29 00:00:00"': None,
        '"2024-01-01 24:00:00"': None,
        '"2024-01-01 10:00:00.5"': None,
        '"2024-01-01 10:00:00\\n"': None,
        '"2024-01-01"': None,
    },
    json_fields.precise_time: {
        '"2024-01-01 10:00:00.000001"': at("2024-01-01 10:00:00.000001"),
        '"2024-01-01 10:00:00.0000001"': None,
    },
    json_fields.document_id: {
        '"a"': "a",
        '{"$oid": "a"}': "a",
        '{"$oid": 5}': None,
        '{"$oid": "a", "b": 1}': None,
    },
    json_fields.document_time: {
        '{"$date": "2024-01-31T23:59:59.999Z"}': at("2024-01-31 23:59:59"),
        '{"$date": "2024-01-31 10:00:00"}': None,
        '"2024-01-31T10:00:00Z"': None,
    },
}


def decode_bodies(spark, bodies, payload, *columns):
    decoded_df = decode(
        make_df(spark, list(enumerate(bodies)), "seq int, body string"), payload
    )
    return [row[1:] for row in sorted(to_rows(decoded_df.select("seq", *columns)))]


@pytest.mark.parametrize("reader", FIELD_CASES)
def test_field_reader_accepts_only_its_own_type(spark, reader):
    bodies = [f'{{"key": {value}}}' for value in FIELD_CASES[reader]]
    values = decode_bodies(
        spark, bodies, Payload([Field("value", "key", reader)]), "value"
    )
    assert [value for (value,) in values] == list(FIELD_CASES[reader].values())


def test_body_must_be_exactly_one_json_object(spark):
    valid = '{"_id": "c1", "name": "A"}'
    invalid = [
        None,
        "",
        " ",
        "null",
        "5",
        valid[:-1],
        valid + "x",
        valid + valid,
        valid + ",1",
        valid + "]",
        f"[{valid}]",
    ]
    invalid += [
        valid.replace('"', "'"),
        valid[:-1] + ",}",
        valid[:-1] + ', "n": NaN}',
        valid[:-1] + ', "n": 01}',
    ]
    defects = decode_bodies(
        spark, [f"\n {valid}\t", *invalid], payloads.COURIER, "courier_id", "defect"
    )
    assert defects == [("c1", None)] + [(None, "not_object")] * len(invalid)


def test_duplicate_keys_use_last_value_and_keys_are_case_sensitive(spark):
    bodies = [
        '{"_id": 1, "\\u005fid": "c1", "name": "A"}',
        '{"_id": "c1", "name": "A", "name": 5}',
        '{"_ID": "c1"}',
    ]
    assert decode_bodies(spark, bodies, payloads.COURIER, "defect") == [
        (None,),
        ("unreadable_field:name",),
        ("unreadable_field:_id",),
    ]


def test_payment_fast_path_matches_general_decoder(spark, monkeypatch):
    rng = random.Random(3)
    lines = [
        make_payment_line('p\u00e9"', 2, 10.5),
        make_payment_line("😀", 1, 99999999999999, -0.00001) | {"note": None},
    ]
    header = {"user_id": -7, "order_id": "o1", "order_date": "2024-02-29 10:00:00"}
    payment = json.dumps(header | {"product_payments": lines})
    snippets = [
        *'{}[],:"\\.-e0159 \n',
        "",
        "",
        '"price": "1",',
        '"price": 1,',
        '"\\u0070rice": true,',
        "00000",
    ]
    bodies = [payment, payment.replace(json.dumps(lines), json.dumps(lines * 3_000))]
    for offset in range(len(payment) + 1):
        bodies += [
            payment[:offset] + snippet + payment[offset + rng.randrange(2) :]
            for snippet in snippets
        ]
    events = [
        (event_id, at("2024-01-01"), payloads.PAYMENT_EVENT, body)
        for event_id, body in enumerate(bodies)
    ]
    outbox_df = make_df(
        spark,
        events,
        "id int, event_ts timestamp_ntz, event_type string, event_value string",
    )

    def decode_outbox() -> list[tuple]:
        return to_rows(
            payloads.decode_events(outbox_df, payloads.PAYMENT_EVENT).drop(
                "event_value"
            )
        )

    fast_path_rows = decode_outbox()
    monkeypatch.setattr(Payload, "regular_shape", None)
    assert fast_path_rows == decode_outbox()


def test_decode_raises_instead_of_changing_session_config(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    with pytest.raises(RuntimeError, match="prepare"):
        decode_bodies(spark, ["{}"], payloads.COURIER)


def test_only_valid_dates_are_unwrapped(spark):
    years = (2023, 2024, 2100, 2400)
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    valid_days = {
        str(date(year, 1, 1) + timedelta(offset))
        for year in years
        for offset in range(366)
    }
    wrapped = [(day, json.dumps({"$date": f"{day}T10:00:00Z"})) for day in days]
    df = make_df(spark, wrapped, "day string, body string")
    for day, body, result in to_rows(
        df.withColumn("result", extended_json.unwrap_extended_json("body"))
    ):
        assert result == (f'"{day} 10:00:00"' if day in valid_days else body)


def test_unwrapping_preserves_numbers_and_wrapper_syntax_inside_strings(spark):
    other_fields = r'"price": 1.10, "big": 12345678901234567890.123456789, "note": "{\"$oid\": \"x\"}"'
    df = make_df(
        spark,
        [(f'{{"a": [{{ "$oid" : "old", "$oid": "x\\"y" }}], {other_fields}}}',)],
        "body string",
    )
    assert to_rows(df.select(extended_json.unwrap_extended_json("body"))) == [
        (f'{{"a": ["x\\"y"], {other_fields}}}',)
    ]


KEYS = st.sampled_from(
    [
        "_id",
        "id",
        "date",
        "final_status",
        "restaurant",
        "user",
        "update_ts",
        "$oid",
        "$date",
    ]
)
TIMES = st.datetimes().flatmap(
    lambda ts: st.sampled_from([ts.isoformat(" ", "seconds"), f"{ts.isoformat()}Z"])
)
LEAVES = st.none() | st.booleans() | st.integers() | st.text(max_size=5) | TIMES
VALUES = st.recursive(
    LEAVES,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(KEYS, inner, max_size=2),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(KEYS, VALUES, min_size=3), min_size=5, max_size=20))
def test_document_decoding_matches_python_reference(spark, documents):
    bodies = [json.dumps(document) for document in documents]
    rows = decode_bodies(
        spark,
        bodies,
        payloads.ORDER,
        *payloads.ORDER.columns,
        extended_json.unwrap_extended_json("body"),
    )
    for document, (*fields, unwrapped_json) in zip(documents, rows):
        order = plain.read_fields(document, plain.RECORD_FIELDS["order_docs"])
        assert fields == [
            order.key,
            order.date,
            order.status,
            order.restaurant,
            order.user,
            order.update_ts,
        ]
        assert json.loads(unwrapped_json) == unwrapped(document)
