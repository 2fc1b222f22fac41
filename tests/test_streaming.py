"""Streams fed in several micro-batches, with a restart from the checkpoint, equal the batch queries."""
import shutil

from pyspark.sql import functions as F

from tavola.operators import events as ev
from tavola.operators import kitchen as kt
from tavola.plans.analytics import BILL_FACT_COLUMNS, ITEM_FACT_COLUMNS, ORDER_FACT_COLUMNS, BusFacts
from tavola.plans.fact_store import FactStore
from tavola.sources.bus import read_events
from tavola.sources.store import read_folder
from tavola.sources.tables import Tables, table_path
from tavola.streaming import jobs
from tavola.streaming.changes import order_changes
from tests.helpers import bus_frame, bus_rows, envelope, placed, status, uid


def _split_bus(spark, small, tmp_path, parts=4):
    """Write the bus table as several files, then feed half of them, restart, and feed the rest."""
    staged = tmp_path / "staged"
    bus = spark.read.parquet(table_path(small, "bus_messages"))
    bus.repartition(parts, "offset").write.parquet(str(staged))
    files = sorted(p for p in staged.iterdir() if p.suffix == ".parquet")
    source = tmp_path / "source"
    source.mkdir()
    return files, source


def _feed(files, source, start, stop):
    for f in files[start:stop]:
        shutil.copy(f, source / f.name)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_facts_survive_restart(spark, small, tmp_path):
    files, source = _split_bus(spark, small, tmp_path)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")

    def run():
        stream = read_events(spark, str(source), ev.CONSUMED_TOPICS, streaming=True, max_files_per_trigger=1)
        jobs.stream_facts(stream, store, ckpt)

    _feed(files, source, 0, 2)
    run()
    _feed(files, source, 2, len(files))
    run()
    run()  # nothing new: a rerun adds nothing
    batch = BusFacts.of(spark, small)
    streamed = FactStore(spark, store)
    assert _rows(streamed.read("order_versions"), ORDER_FACT_COLUMNS) == _rows(batch.order_versions, ORDER_FACT_COLUMNS)
    assert _rows(streamed.read("order_item_facts"), ITEM_FACT_COLUMNS) == _rows(batch.lines, ITEM_FACT_COLUMNS)
    assert sorted(map(repr, streamed.read("bill_versions").select(*BILL_FACT_COLUMNS).collect())) == \
        sorted(map(repr, batch.bill_versions.select(*BILL_FACT_COLUMNS).collect()))
    cols = ["topic", "partition", "offset", "reason"]
    from tavola.plans.analytics import dead_letters

    assert _rows(streamed.read("dead_letters"), cols) == _rows(dead_letters(spark, small), cols)


def test_stream_state_tickets_and_dedupe(spark, small, tmp_path):
    files, source = _split_bus(spark, small, tmp_path)
    out = tmp_path / "out"

    def run():
        def stream():
            return read_events(spark, str(source), ev.CONSUMED_TOPICS, streaming=True, max_files_per_trigger=1)

        jobs.stream_order_state(stream(), str(out / "state"), str(out / "ck_state"))
        jobs.stream_dedupe_events(stream(), str(out / "dedupe"), str(out / "ck_dedupe"))
        jobs.stream_tickets(stream(), Tables(spark, small).kitchen_tickets, str(out / "tickets"), str(out / "ck_t"))
        jobs.stream_bills(stream(), str(out / "bills"), str(out / "ck_b"))
        jobs.stream_hourly_sales(stream(), str(out / "sales"), str(out / "ck_s"))

    _feed(files, source, 0, 1)
    run()
    _feed(files, source, 1, len(files))
    run()
    batch = BusFacts.of(spark, small)
    latest = batch.latest_orders()
    cols = ["id", "status", "updated_at", "event_timestamp"]
    assert _rows(jobs.current_order_state(spark, str(out / "state")), cols) == _rows(latest, cols)
    counts = {r["status"]: r["count"] for r in jobs.current_status_counts(spark, str(out / "state")).collect()}
    assert counts == {r["status"]: r["count"] for r in latest.groupBy("status").count().collect()}
    assert _rows(read_folder(spark, str(out / "dedupe")), ["event_id", "event_type", "event_ts", "order_id"]) == \
        _rows(ev.dedupe_events(batch.events), ["event_id", "event_type", "event_ts", "order_id"])
    tickets = kt.create_tickets(batch.placed, Tables(spark, small).kitchen_tickets)
    got = kt.parse_ticket_items(read_folder(spark, str(out / "tickets")))
    assert _rows(got, ["order_id", "created_at", "status"]) == _rows(tickets, ["order_id", "created_at", "status"])
    sales = {(r.restaurant_id, r.hour): (r.orders, r.revenue) for r in jobs.hourly_sales(spark, str(out / "sales")).collect()}
    hours = batch.order_facts.groupBy("restaurant_id", F.date_trunc("hour", "created_at").alias("hour"))
    assert sales == {(r.restaurant_id, r.hour): (r.n, r.total) for r in hours.agg(F.count("id").alias("n"), F.sum("total_amount").alias("total")).collect()}
    bills = jobs.current_bills(spark, str(out / "bills"))
    jobs.publish_bills(spark, str(out / "bills"), str(out / "bus"))
    published = [r.value for r in read_folder(spark, str(out / "bus")).collect()]
    assert len(published) == bills.count() > 0 and all(b'"bill.generated"' in value for value in published)
    from tavola.operators import billing as bl

    billed = ev.of_type(batch.events, ev.BILL_GENERATED).select("order_id").distinct()
    expected = bl.create_bills(batch.order_facts, billed)
    assert _rows(bills, ["order_id", "total_amount", "generated_at"]) == _rows(expected, ["order_id", "total_amount", "generated_at"])
    assert bills.filter(F.col("status") != "PENDING").count() == 0


def test_dedupe_within_horizon_drops_close_copies(spark, tmp_path):
    from tests.helpers import bus_frame, bus_rows, placed

    first = placed(1, 10, 20, [(30, "Dosa", 1, "1.00")], "2026-03-02T12:00:00Z")
    other = placed(2, 11, 20, [(30, "Dosa", 1, "1.00")], "2026-03-02T12:10:00Z")
    source = tmp_path / "source"
    bus_frame(spark, bus_rows([first, first, other])).coalesce(1).write.mode("append").parquet(str(source))
    bus_frame(spark, bus_rows([first], start=10)).coalesce(1).write.mode("append").parquet(str(source))
    stream = read_events(spark, str(source), ev.CONSUMED_TOPICS, streaming=True, max_files_per_trigger=1)
    out = tmp_path / "out"
    jobs.stream_dedupe_within_horizon(stream, str(out / "events"), str(out / "ck"), horizon="1 hour")
    got = sorted(r["event_id"] for r in read_folder(spark, str(out / "events")).collect())
    assert len(got) == 2 and len(set(got)) == 2


def test_bus_stream_keeps_each_message_once(spark, small, tmp_path):
    bus = spark.read.parquet(f"{small}/bus_messages.parquet")
    for _ in range(2):  # the same messages in two files
        bus.coalesce(1).write.mode("append").parquet(str(tmp_path / "bus"))
    stream = read_events(spark, str(tmp_path / "bus"), ev.CONSUMED_TOPICS, streaming=True, max_files_per_trigger=1)
    stream.writeStream.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(
        path=str(tmp_path / "out"), format="parquet").awaitTermination()
    once = read_events(spark, str(tmp_path / "bus"), ev.CONSUMED_TOPICS)
    keys = ["topic", "partition", "offset"]
    found = spark.read.parquet(str(tmp_path / "out")).select(*keys)
    assert found.count() == once.count() and found.exceptAll(once.select(*keys)).count() == 0


def test_changes_take_back_what_later_messages_refute(spark, tmp_path):
    """An order first seen at noon was placed at eleven; another was billed elsewhere."""
    soup, source, out = [(30, "Soup", 2, "1.10")], str(tmp_path / "source"), str(tmp_path / "out")
    noon = placed(2, 10, 20, soup, "2026-03-02T12:00:00Z")
    billed = envelope(5, "bill.generated", "2026-03-02T12:30:00Z", {
        "bill_id": uid(7), "order_id": uid(11), "restaurant_id": uid(20), "user_id": uid(900), "subtotal": "2.20",
        "tax_amount": "0.22", "discount_amount": "0", "total_amount": "2.42"})
    batches = [
        [status(1, 10, 20, "PLACED", "READY", "2026-03-02T13:00:00Z")],
        [noon, placed(3, 11, 20, soup, "2026-03-02T12:10:00Z"), noon],
        # The copy of the first update comes last but counts where it first stood.
        [placed(4, 10, 20, soup, "2026-03-02T11:00:00Z"), billed, status(6, 10, 20, "READY", "COMPLETED", "2026-03-02T13:00:00Z"),
         status(1, 10, 20, "PLACED", "READY", "2026-03-02T13:00:00Z")],
    ]
    found = []
    for at, values in enumerate(batches):
        bus_frame(spark, bus_rows(values, start=at * 10)).coalesce(1).write.mode("append").parquet(source)
        for job, name in ((jobs.stream_hourly_sales, "sales"), (jobs.stream_bills, "bills"), (jobs.stream_order_state, "state")):
            job(read_events(spark, source, ev.CONSUMED_TOPICS, streaming=True), f"{out}/{name}", f"{out}/ck_{name}")
        found.append((
            sorted((r.hour.hour, r.orders, str(r.revenue)) for r in jobs.hourly_sales(spark, f"{out}/sales").collect()),
            sorted(r.order_id for r in jobs.current_bills(spark, f"{out}/bills").collect()),
            sorted(tuple(r) for r in jobs.current_status_counts(spark, f"{out}/state").collect()),
        ))
    assert found == [
        ([], [], []),
        ([(12, 2, "4.40")], [uid(10), uid(11)], [("PENDING", 1), ("READY", 1)]),
        ([(11, 1, "2.20"), (12, 1, "2.20")], [uid(10)], [("COMPLETED", 1), ("PENDING", 1)]),
    ]


def test_order_changes_need_no_python_for_each_order(spark, small):
    stream = read_events(spark, table_path(small, "bus_messages"), ev.CONSUMED_TOPICS, streaming=True)
    plan = order_changes(stream, ev.STATUS_UPDATED, ev.BILL_GENERATED)._jdf.queryExecution().analyzed().toString()
    assert "collect_list" in plan and "InPandas" not in plan


def test_placements_and_notifications_over_several_batches(spark, small, tmp_path):
    """Two batches, each in a run of its own, come to what one batch over all rows gives."""
    tables, parts = Tables(spark, small), {}
    for name, table in (("requests", tables.order_requests), ("commands", tables.ticket_commands)):
        # Commands and requests arrive in order of time.
        at = F.unix_micros("ts")
        middle = table.agg(F.percentile_approx(at, 0.5)).first()[0]
        parts[name] = [table.filter(at <= middle), table.filter((at > middle) | at.isNull())], table

    def run(job, name, out, halves, read):
        source = str(tmp_path / f"{out}-in")
        for half in halves:
            half.coalesce(1).write.mode("append").parquet(source)
            job(spark.readStream.schema(half.schema).parquet(source), str(tmp_path / out), str(tmp_path / f"{out}-ck"))
        return sorted(map(repr, read(str(tmp_path / out)).collect()))

    def place(requests, out, checkpoint):
        jobs.stream_order_placement(requests, tables.foods, out, checkpoint)

    def notify(commands, out, checkpoint):
        jobs.stream_ready_notifications(commands, tables.kitchen_tickets, tables.users, out, checkpoint)

    def outbox(out):
        return read_folder(spark, f"{out}/outbox").drop("batch_id")

    for job, name, read in ((place, "requests", lambda out: jobs.placement_results(spark, out)), (notify, "commands", outbox)):
        halves, whole = parts[name]
        found = run(job, name, f"{name}-2", halves, read)
        assert found == run(job, name, f"{name}-1", [whole], read) and found
