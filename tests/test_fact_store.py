"""Facts from several captures of the bus equal those of one run over everything."""

import pytest
from pyspark.sql import functions as F

from tavola.operators import events as ev
from tavola.operators import facts as fx
from tavola.plans.analytics import BusFacts, bus_capture, dead_letters
from tavola.plans.fact_store import DEAD_LETTERS, FACT_TABLES, FactStore
from tests.helpers import bus_frame, bus_rows, envelope, placed, status, uid

MARCH, APRIL = "2026-03-30T12:00:00Z", "2026-04-01T12:00:00Z"


@pytest.fixture(scope="module")
def bus(spark, small):
    return spark.read.parquet(f"{small}/bus_messages.parquet")


def contents(store, tables=tuple(FACT_TABLES)):
    return {table: sorted(map(repr, store.read(table).collect())) for table in tables}


@pytest.fixture(scope="module")
def fresh(spark, bus, tmp_path_factory):
    store = FactStore(spark, str(tmp_path_factory.mktemp("fresh")))
    store.ingest(bus)
    return contents(store)


def test_one_run_holds_the_fact_tables(spark, bus, small, fresh):
    facts = BusFacts.of(spark, small)
    for table, (build, _, _) in FACT_TABLES.items():
        assert fresh[table] == sorted(map(repr, build(facts).collect())) and fresh[table]


@pytest.mark.parametrize("captures", [
    ["offset < 60", "offset >= 60"],
    ["offset >= 60", "offset < 80", "offset < 60"],  # late, overlapping and repeated
    ["offset % 3 = 1", "true", "true"],
])
def test_successive_captures_leave_the_facts_of_one_run(spark, bus, small, fresh, tmp_path, captures):
    store = FactStore(spark, str(tmp_path))
    for capture in captures:
        store.ingest(bus.filter(capture))
    assert contents(store) == fresh
    found = store.read(DEAD_LETTERS).select("topic", "partition", "offset", "reason", "value")
    assert sorted(map(repr, found.collect())) == sorted(map(repr, dead_letters(spark, small).collect()))


@pytest.mark.parametrize("last", ["events", "order_item_facts", "latest_bills"])
def test_a_stopped_run_is_done_by_the_next(spark, bus, fresh, tmp_path, monkeypatch, last):
    store = FactStore(spark, str(tmp_path))
    store.ingest(bus.filter("offset < 60"))
    write = FactStore._write

    def stop(self, rows, table, *rest):
        lines = write(self, rows, table, *rest)
        if table == last:
            raise InterruptedError
        return lines

    monkeypatch.setattr(FactStore, "_write", stop)
    before = contents(store)
    with pytest.raises(InterruptedError):
        store.ingest(bus)
    assert contents(store) == before
    monkeypatch.setattr(FactStore, "_write", write)
    store.ingest(bus)
    assert contents(store) == fresh


def test_only_months_with_changed_rows_are_written_again(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    soup = [(1, "Soup", 1, "2.50")]
    store.ingest(bus_frame(spark, bus_rows([placed(2, 1, 1, soup, MARCH), placed(3, 2, 1, soup, APRIL)], start=5)))
    store.ingest(bus_frame(spark, bus_rows([status(4, 1, 1, "PLACED", "READY", APRIL)], start=9)))
    assert store.months("order_versions") == {202603: [0, 1], 202604: [0]}
    assert store.months("latest_orders") == {202603: [1], 202604: [0]}
    # The order was in truth placed in April, by a message that arrives last and counts as first.
    early = placed(1, 1, 1, soup, APRIL) | {"timestamp": "2026-03-01T00:00:00Z"}
    store.ingest(bus_frame(spark, bus_rows([early])))
    assert store.months("order_versions") == {202604: [0, 2]}
    assert {(r.id, r.status) for r in store.read("latest_orders").collect()} == {(uid(1), "READY"), (uid(2), "PENDING")}


def test_months_merge_into_one_sorted_file(spark, bus, fresh, tmp_path):
    store = FactStore(spark, str(tmp_path))
    for part in range(3):
        store.ingest(bus.filter(F.col("offset") % 3 == part))
    before = store.file_sizes("order_versions")
    store.compact(202604)
    merged = store.file_sizes("order_versions")
    assert contents(store) == fresh and len(before[202603]) > 1
    assert {month: len(sizes) for month, sizes in merged.items() if month < 202604} == {202603: 1}
    rows = store.read("order_item_facts", [202603]).select("order_id", "food_id", "id").collect()
    assert rows == sorted(rows)
    runs = store.months("order_versions")
    store.compact(202604)
    assert store.months("order_versions") == runs
    later = status(9_999, 1, 1, "PLACED", "READY", APRIL)
    first = store.read("latest_orders").first().id
    later["data"]["order_id"] = first
    store.ingest(bus_frame(spark, bus_rows([later], start=10**6)))
    assert store.read("order_versions").filter(F.col("id") == first).filter(F.col("seq") == 10**6).count() == 1


def test_captures_without_facts(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    nothing = bus_frame(spark, bus_rows([b"{broken"]))
    store.ingest(nothing.limit(0))
    store.ingest(nothing)
    store.ingest(nothing.union(bus_frame(spark, bus_rows([envelope(1, "unheard.of", MARCH, {})], start=7))))
    assert store.read(DEAD_LETTERS).count() == 1 and store.read("order_versions").count() == 0
    assert fx.latest_versions(store.read("bill_versions")).count() == ev.valid_events(store.read("events")).count() == 0


def test_files_take_less_room_than_with_snappy(spark, small, tmp_path):
    store, rows = FactStore(spark, str(tmp_path / "store")), str(tmp_path / "snappy")
    store.ingest(bus_capture(spark, small))
    store.read("order_versions").coalesce(1).write.parquet(rows, compression="snappy")
    plain = sum(file.stat().st_size for file in (tmp_path / "snappy").glob("*.parquet"))
    assert sum(sum(sizes) for sizes in store.file_sizes("order_versions").values()) < plain
