"""Bus decoding: every dead-letter reason, unknown types, strict JSON types."""

import json

from pyspark.sql import functions as F

from tavola.operators import events as ev
from tests.helpers import bus_frame, bus_rows, envelope, placed, status, uid

TS = "2026-03-02T12:00:00.123456789Z"


def _classify(spark, values, topic="order.events"):
    raw = bus_frame(spark, bus_rows(values, topic))
    out = ev.classify_messages(ev.distinct_messages(raw)).orderBy("offset").collect()
    return [(r["decode_status"], r["reason"]) for r in out]


def test_each_reason_in_order(spark):
    good = placed(1, 10, 20, [(30, "Dosa", 2, "10.05")], TS)
    no_type = {"event_id": uid(2), "timestamp": TS, "data": {}}
    bad_qty = placed(3, 11, 20, [(30, "Dosa", 2, "10.05")], TS)
    bad_qty["data"]["items"][0]["quantity"] = "2"
    missing_old = status(4, 10, 20, "PLACED", "ACCEPTED", TS)
    del missing_old["data"]["old_status"]
    values = [
        b"",  # empty
        b'{"event_id":"\xc3(\xff","event_type":"order.placed"}',  # invalid UTF-8, made up for the test
        b'{"event_id": "abc", "event_',  # truncated JSON
        b"[1, 2]",  # JSON but not an object
        no_type,
        envelope(5, "order.refunded", TS, {"order_id": uid(10)}),  # unknown type
        envelope(6, "ORDER.PLACED", TS, {"order_id": uid(10)}),  # types match case-sensitively
        bad_qty,
        missing_old,
        good,
    ]
    assert _classify(spark, values) == [
        ("dead", "empty_payload"),
        ("dead", "invalid_utf8"),
        ("dead", "invalid_json"),
        ("dead", "invalid_json"),
        ("dead", "missing_event_type"),
        ("ignored", None),
        ("ignored", None),
        ("dead", "invalid_payload"),
        ("dead", "invalid_payload"),
        ("valid", None),
    ]


def test_payload_rules(spark):
    base = placed(1, 10, 20, [(30, "Dosa", 2, "10.05")], TS)
    as_number = placed(2, 11, 20, [(30, "Dosa", 2, "10.05")], TS)
    as_number["data"]["total_amount"] = 20.1
    bad_id = placed(3, 12, 20, [(30, "Dosa", 2, "10.05")], TS)
    bad_id["data"]["user_id"] = "not-a-uuid"
    bad_time = placed(4, 13, 20, [(30, "Dosa", 2, "10.05")], "2026-03-02 12:00:00")
    money_word = placed(5, 14, 20, [(30, "Dosa", 2, "10.05")], TS, total="ten")
    paid_bad_method = envelope(6, "bill.paid", TS, {
        "bill_id": uid(40), "order_id": uid(10), "restaurant_id": uid(20), "user_id": uid(900),
        "total_amount": "22.11", "payment_method": "Card", "paid_at": TS})
    paid_ok = envelope(7, "bill.paid", TS, {
        "bill_id": uid(40), "order_id": uid(10), "restaurant_id": uid(20), "user_id": uid(900),
        "total_amount": "22.11", "payment_method": "card", "paid_at": "2026-03-02T12:00:00+05:30"})
    got = _classify(spark, [base, as_number, bad_id, bad_time, money_word, paid_bad_method, paid_ok])
    assert [s for s, _ in got] == ["valid", "valid", "dead", "dead", "dead", "dead", "valid"]


def test_typed_fields_and_time_truncation(spark):
    raw = bus_frame(spark, bus_rows([placed(1, 10, 20, [(30, "Dosa", 2, "10.05"), (31, "Chai", 4, "2.50")], TS)]))
    row = ev.decode_events(raw).select("event_ts", "items", "total_amount").first()
    assert row["event_ts"].microsecond == 123456
    assert [i["quantity"] for i in row["items"]] == [2, 4]
    assert str(row["total_amount"]) == "30.10"


def test_every_message_lands_in_exactly_one_place(spark):
    values = [b"", b"{", envelope(1, "x.y", TS, {}), placed(2, 10, 20, [(30, "Dosa", 1, "1.00")], TS)]
    rows = bus_rows(values) + bus_rows(values)  # each message read twice
    raw = bus_frame(spark, rows)
    classified = ev.classify_messages(ev.distinct_messages(raw))
    assert classified.count() == len(values)
    assert ev.decode_events(raw).count() + ev.dead_letters(classified).count() + classified.filter(
        F.col("decode_status") == "ignored").count() == len(values)


def test_dedupe_counts_copies(spark):
    e = placed(1, 10, 20, [(30, "Dosa", 1, "1.00")], TS)
    raw = bus_frame(spark, bus_rows([e, e, e]))
    out = ev.dedupe_events(ev.decode_events(raw)).collect()
    assert len(out) == 1 and out[0]["copies"] == 3 and out[0]["offset"] == 0


def test_a_message_is_parsed_once(spark, tmp_path):
    bus_frame(spark, bus_rows([placed(1, 10, 20, [(30, "Dosa", 1, "1.00")], TS)])).write.parquet(str(tmp_path / "bus"))
    classified = ev.classify_messages(spark.read.parquet(str(tmp_path / "bus")))
    plan = classified._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("~end\"]") == 1


def test_text_around_the_object_is_no_message(spark):
    whole = json.dumps(placed(1, 10, 20, [(30, "Dosa", 1, "1.00")], TS)).encode()
    # Made up for the test: blanks may surround the object, anything else may not.
    values = [b" \n" + whole + b"\t", whole + b"x", whole + b',"~end"', whole + b',"\\u007eend",' + whole, whole + whole, b"[" + whole + b"]", b"null", b" "]
    assert _classify(spark, values) == [("valid", None)] + [("dead", "invalid_json")] * 7


def test_text_that_looks_like_another_type_counts_as_text(spark):
    def address(value, dish="Dosa"):
        message = placed(1, 10, 20, [(30, dish, 1, "1.00")], TS)
        message["data"]["delivery_address"] = value
        return message

    texts = [address("12"), address("true"), address("{x"), address(None), address("7 Hill", "65")]
    others = [address(12), address(True), address({"x": 1}), address("7 Hill", 65), address("7 Hill", [65])]
    assert _classify(spark, texts + others) == [("valid", None)] * 5 + [("dead", "invalid_payload")] * 5


def test_fields_are_read_without_taking_the_variant_apart(spark, tmp_path):
    bus_frame(spark, bus_rows([placed(1, 10, 20, [(30, "Dosa", 1, "1.00")], TS)])).write.parquet(str(tmp_path / "bus"))
    classified = ev.classify_messages(spark.read.parquet(str(tmp_path / "bus")))
    plan = classified._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_long_amounts_are_rounded_once(spark):
    text = json.dumps(placed(1, 10, 20, [(30, "Dosa", 1, "7.77")], TS, total="8.88"))
    text = text.replace('"7.77"', "12.3449999999999999999").replace('"8.88"', "0.00499999999999999999")
    row = ev.decode_events(bus_frame(spark, bus_rows([text.encode()]))).first()
    assert (str(row["total_amount"]), str(row["items"][0]["unit_price"])) == ("0.00", "12.34")
