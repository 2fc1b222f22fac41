"""Fact tables kept current from successive captures of the bus.

Each ingest is a run.  It decodes only messages whose offsets no earlier run has stored, and then works
on the orders and bills that those messages name, from all their stored events.  New fact rows are
added to their months as further files.  Where a late message changes rows that exist, the whole month
is written again.  So any series of captures, in any order, overlapping or repeated, ends with the rows
of one run over everything.

Layout under the store's folder: ``<table>/run=<n>/month=<yyyymm>`` holds data and ``commits/run=<n>``
says what a run did to which months.  Readers follow the commits alone.  A run that was stopped has
none: its files count for nothing, and the next run does its work.  Files are never changed or removed.
One run writes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tavola.functions.encode import month_of
from tavola.functions.ordering import spread
from tavola.operators import events as ev
from tavola.operators import facts as fx
from tavola.operators import orders as od
from tavola.plans.analytics import BILL_FACT_COLUMNS, ITEM_FACT_COLUMNS, ORDER_FACT_COLUMNS, BusFacts
from tavola.sources.schemas import BUS_MESSAGES
from tavola.sources.store import COMPRESSION, committed_numbers, data_files, materialized, next_number

EVENTS, DEAD_LETTERS, COMMITS = "events", "dead_letters", "commits"
MESSAGE_KEY = ["topic", "partition", "offset"]
#: What a run does to a month: add files, write it again because rows changed, or merge its files.
ADDED, REWRITTEN, MERGED = "added", "rewritten", "merged"

Tables = dict[str, tuple[Callable[[BusFacts], DataFrame], str, list[str]]]
_BY_RESTAURANT = ["restaurant_id", "created_at", "id"]
#: What each table holds, the column naming the order or bill of a row, and how a month is sorted.
FACT_TABLES: Tables = {
    "order_versions": (lambda bus: bus.order_versions.select(*ORDER_FACT_COLUMNS, "partition"), "id", _BY_RESTAURANT),
    "order_item_facts": (lambda bus: bus.lines.select(*ITEM_FACT_COLUMNS, "restaurant_id"), "order_id", ["order_id", "food_id", "id"]),
    "bill_versions": (lambda bus: bus.bill_versions.select(*BILL_FACT_COLUMNS, "partition"), "id", _BY_RESTAURANT),
    "latest_orders": (lambda bus: bus.latest_orders().select(*ORDER_FACT_COLUMNS, "partition"), "id", _BY_RESTAURANT),
    "latest_bills": (lambda bus: bus.latest_bills().select(*BILL_FACT_COLUMNS, "partition"), "id", _BY_RESTAURANT),
}


def _entity() -> Column:
    """What an event belongs to: bill events to their bill, the others to their order."""
    return F.when(F.col("event_type").isin(ev.BILL_GENERATED, ev.BILL_PAID), F.col("bill_id")).otherwise(F.col("order_id"))


def _stored_messages(messages: DataFrame) -> DataFrame:
    """Decoded events, and bad messages with their bytes; unknown event types are left out."""
    classified = ev.classify_messages(messages).filter(F.col("decode_status") != ev.IGNORED)
    return classified.drop("key").withColumns({
        "value": F.when(F.col("decode_status") == ev.DEAD, F.col("value")),
        "entity": _entity(), "month": month_of(F.coalesce("event_ts", "timestamp")),
    })


#: The same for the order table that status updates from the bus are applied to.
ORDER_TABLES: Tables = {
    "update_outcomes": (lambda bus: bus.update_outcomes.withColumn("month", month_of("event_ts")), "order_id", ["order_id", "event_ts", "event_id"]),
    "orders": (lambda bus: od.orders_after_updates(bus.order_facts, bus.update_outcomes), "order_id", ["restaurant_id", "created_at", "order_id"]),
}
#: Wide rows for reports, which ``refresh_reports`` derives from the fact tables.
REPORT_TABLES = {"orders_analytics": ["event_date", "order_id"], "order_items_analytics": ["event_date", "order_id", "line_no"]}


class FactStore:
    """The event store in ``folder`` and the ``tables`` derived from its events."""

    def __init__(self, spark: SparkSession, folder: str, tables: Tables = FACT_TABLES):
        self.spark, self.folder, self.tables = spark, folder.rstrip("/"), tables
        self.sorted_by = REPORT_TABLES | {name: keys for name, (_, _, keys) in tables.items()}
        self._known: tuple[list[int], list[Row]] = [], []
        nothing = spark.createDataFrame([], _stored_messages(spark.createDataFrame([], BUS_MESSAGES)).schema)
        bus = BusFacts.from_events(ev.valid_events(nothing))
        self.schemas = {name: build(bus).schema for name, (build, _, _) in tables.items()}
        self.schemas[EVENTS] = nothing.schema
        self.schemas[DEAD_LETTERS] = ev.dead_letters(nothing, "month").schema

    # -------------------------------------------------------------- reading

    def _commits(self) -> list[Row]:
        """What all finished runs did to each month of each table, in order."""
        path = f"{self.folder}/{COMMITS}"
        runs = committed_numbers(self.spark, path, "run")
        if runs != self._known[0]:
            commits = self.spark.read.option("basePath", path).parquet(*[f"{path}/run={run}" for run in runs])
            self._known = runs, commits.orderBy("run").collect()
        return self._known[1]

    def months(self, table: str) -> dict[int, list[int]]:
        """The runs that hold the current rows of each month of ``table``."""
        found: dict[int, list[int]] = {}
        for row in self._commits():
            if row.fact_table == table:
                found[row.month] = (found.get(row.month, []) if row.change == ADDED else []) + [row.run] * row.has_rows
        return {month: runs for month, runs in found.items() if runs}

    def read(self, table: str, months: Iterable[int] | None = None) -> DataFrame:
        """The current rows of ``table``, of all months or some."""
        current = self.months(table)
        wanted = current if months is None else [month for month in months if month in current]
        return self._rows(table, [f"run={run}/month={month}" for month in wanted for run in current[month]])

    def events(self) -> DataFrame:
        """The valid events of all captures, decoded; a message may be there twice."""
        return ev.valid_events(self.read(EVENTS))

    def _rows(self, table: str, parts: list[str]) -> DataFrame:
        schema, base = self.schemas[table], f"{self.folder}/{table}"
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{part}" for part in parts])
        return rows.select(*schema.names)

    def count_rows(self, tables: Iterable[str]) -> DataFrame:
        """Rows of each month of ``tables``."""
        counts = [
            self.read(table).groupBy("month").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("fact_table"), "month", "row_count")
            for table in tables
        ]
        return reduce(DataFrame.union, counts)

    # -------------------------------------------------------------- writing

    def _write(self, rows: DataFrame, table: str, run: int, rewritten: Iterable[int] = ()) -> list[tuple[str, int, str, bool]]:
        """Write a run's rows of ``table``, sorted within months; returns the lines of its commit."""
        keys, path, again = MESSAGE_KEY, f"{self.folder}/{table}/run={run}", set(rewritten)
        if table in self.sorted_by:
            # Messages stay where they are decoded: finding ranges would decode them once more.
            keys = self.sorted_by[table]
            rows = rows.repartitionByRange("month", *keys)
        rows.sortWithinPartitions("month", *keys).write.partitionBy("month").parquet(path, compression=COMPRESSION)
        filled = set(data_files(self.spark, path, "month"))
        return [(table, month, REWRITTEN if month in again else ADDED, month in filled) for month in sorted(filled | again)]

    def _commit(self, run: int, lines: list[tuple[str, int, str, bool]]) -> None:
        if lines:
            commit = self.spark.createDataFrame(lines, "fact_table string, month int, change string, has_rows boolean")
            commit.coalesce(1).write.parquet(f"{self.folder}/{COMMITS}/run={run}")

    def _next_run(self) -> int:
        """A number that no run has used, finished or not."""
        return max(next_number(self.spark, f"{self.folder}/{table}", "run") for table in {*self.schemas, *REPORT_TABLES})

    def _unseen(self, messages: DataFrame) -> DataFrame:
        """Messages that no finished run has stored.  Of what is stored, only keys in the range of the
        new offsets are read."""
        messages = spread(messages.filter(F.col("topic").isin(*ev.CONSUMED_TOPICS)), MESSAGE_KEY)
        if not self.months(EVENTS):
            return messages
        low, high = messages.agg(F.min("offset"), F.max("offset")).first()
        return messages.join(self.read(EVENTS).filter(F.col("offset").between(low, high)).select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")

    def ingest(self, messages: DataFrame) -> None:
        """Add a capture of the bus, which may hold messages twice and overlap with earlier ones."""
        run, earlier = self._next_run(), self.read(EVENTS)
        lines = self._write(_stored_messages(self._unseen(messages)), EVENTS, run)
        if not lines:
            return
        stored = self._rows(EVENTS, [f"run={run}/month={month}" for _, month, *_ in lines])
        lines += self._write(ev.dead_letters(stored, "month").dropDuplicates(MESSAGE_KEY), DEAD_LETTERS, run)
        events = ev.valid_events(stored)
        touched = events.select("entity").distinct()
        if self.months(EVENTS):
            # One column of the history tells the months in which the touched orders and bills have events.
            known = earlier.select("entity", "month").join(touched, "entity", "left_semi").select("month").distinct().collect()
            history = ev.valid_events(self.read(EVENTS, [row.month for row in known])).join(touched, "entity", "left_semi")
            events = materialized(events.unionByName(history), "touched_events")
        bus = BusFacts.from_events(events)
        for table, (build, owner, _) in self.tables.items():
            lines += self._update(table, build(bus), touched.withColumnRenamed("entity", owner), run)
        self._commit(run, lines)

    def _update(self, table: str, fresh: DataFrame, touched: DataFrame, run: int) -> list[tuple[str, int, str, bool]]:
        """Make ``fresh`` the rows of what ``touched``, a table of one column, names."""
        if not self.months(table):
            return self._write(fresh, table, run)
        names, (owner,) = self.schemas[table].names, touched.columns
        fresh = materialized(fresh, f"fresh_{table}")
        stored = materialized(self.read(table).join(touched, owner, "left_semi").select(*names), f"stored_{table}")
        same = reduce(Column.__and__, [F.col(f"stored.{name}").eqNullSafe(F.col(f"fresh.{name}")) for name in names])
        gone = stored.alias("stored").join(fresh.alias("fresh"), same, "left_anti")
        rewritten = [row.month for row in gone.select("month").distinct().collect()]
        again = F.col("month").isin(rewritten)
        rows = fresh.alias("fresh").join(stored.alias("stored"), same, "left_anti").filter(~again)
        if rewritten:
            others = self.read(table, rewritten).join(touched, owner, "left_anti").select(*names)
            rows = rows.unionByName(fresh.filter(again)).unionByName(others)
        return self._write(rows, table, run, rewritten)

    # -------------------------------------------------------------- reports

    def _written_since(self, table: str, run: int) -> DataFrame:
        """The rows of ``table`` that runs after ``run`` wrote."""
        return self._rows(table, [f"run={r}/month={month}" for month, runs in self.months(table).items() for r in runs if r > run])

    def refresh_orders_report(self) -> DataFrame:
        """Bring the wide order table up to date with the facts, and return it.

        Only orders with new rows, or with bills that have some, are worked out again.
        """
        table, versions, bills = "orders_analytics", self.read("order_versions"), self.read("bill_versions")
        self.schemas[table] = fx.order_report_rows(versions, bills).schema
        last = max((row.run for row in self._commits() if row.fact_table == table), default=-1)
        if last >= 0:
            changed = self._written_since("order_versions", last).select(F.col("id").alias("order_id")).union(
                self._written_since("bill_versions", last).select("order_id"))
            changed = materialized(changed.distinct(), "changed_orders")
            versions = versions.join(changed.withColumnRenamed("order_id", "id"), "id", "left_semi")
            bills = bills.join(changed, "order_id", "left_semi")
        else:
            changed = versions.select(F.col("id").alias("order_id"))
        run = self._next_run()
        self._commit(run, self._update(table, fx.order_report_rows(versions, bills), changed, run))
        return self.read(table)

    def refresh_lines_report(self, foods: DataFrame, categories: DataFrame) -> DataFrame:
        """Bring the wide table of order lines up to date with the facts and the catalog, and return it.

        A renamed category changes lines of any age, so all are compared; only months with changes are written.
        """
        table, run = "order_items_analytics", self._next_run()
        fresh = fx.line_report_rows(self.read("order_item_facts"), foods, categories)
        self.schemas[table] = fresh.schema
        known = self.read(table).select("order_id").distinct()
        self._commit(run, self._update(table, fresh, known, run))
        return self.read(table)

    # -------------------------------------------------------------- small files

    def file_sizes(self, table: str) -> dict[int, list[int]]:
        """The bytes of each data file that holds rows of each month of ``table``."""
        sizes: dict[int, list[int]] = {}
        months = self.months(table)
        for run in {run for runs in months.values() for run in runs}:
            for month, found in data_files(self.spark, f"{self.folder}/{table}/run={run}", "month").items():
                if run in months.get(month, []):
                    sizes.setdefault(month, []).extend(found)
        return sizes

    def compact(self, before: int, file_bytes: int = 128 << 20) -> None:
        """Merge the files of every month before month ``before`` into files of about ``file_bytes``.

        A merged month is a further run's; a stop loses nothing, since readers pass over unfinished runs.
        A month that nothing was added to since its last merge is left alone.
        """
        run, merged = self._next_run(), {(row.fact_table, row.run) for row in self._commits() if row.change == MERGED}
        lines = []
        for table in self.tables:
            months = self.months(table)
            for month, sizes in sorted(self.file_sizes(table).items()):
                files = sum(sizes) // file_bytes + 1
                if month >= before or len(sizes) <= files or {(table, r) for r in months[month]} <= merged:
                    continue
                keys = self.sorted_by[table]
                rows = self.read(table, [month]).drop("month").repartitionByRange(files, *keys).sortWithinPartitions(*keys)
                rows.write.parquet(f"{self.folder}/{table}/run={run}/month={month}", compression=COMPRESSION)
                lines.append((table, month, MERGED, True))
        self._commit(run, lines)
