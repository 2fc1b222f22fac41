"""Order service queries over ``order_requests``, ``foods`` and ``order_commands``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import events as ev
from tavola.operators import orders as od
from tavola.sources.tables import Tables


class OrderBook:
    """Evaluated requests and placed orders of one input folder, built lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = Tables(spark, folder)
        self.evaluated = od.evaluate_requests(self.tables.order_requests, self.tables.foods)
        self.orders = od.placed_orders(self.evaluated)

    def transitions(self) -> DataFrame:
        return od.apply_order_transitions(self.orders, self.tables.order_commands)

    def state(self) -> DataFrame:
        return od.order_state(self.orders, self.transitions())


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return od.validate_orders(OrderBook(spark, folder).evaluated)


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return od.order_lines(OrderBook(spark, folder).orders)


def place_orders(spark: SparkSession, folder: str) -> DataFrame:
    return od.order_headers(OrderBook(spark, folder).orders)


def order_placed_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.order_placed_events(OrderBook(spark, folder).orders)


def request_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return od.request_outcome_counts(OrderBook(spark, folder).evaluated)


def apply_order_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return OrderBook(spark, folder).transitions().drop("seq")


def order_state(spark: SparkSession, folder: str) -> DataFrame:
    return OrderBook(spark, folder).state()


def user_orders(spark: SparkSession, folder: str) -> DataFrame:
    book = OrderBook(spark, folder)
    return od.user_orders(book.orders, book.state())


def order_details(spark: SparkSession, folder: str, lookups: DataFrame) -> DataFrame:
    """Answer ``(order_id, requester)`` look-ups against the orders placed from the requests."""
    return od.order_details(lookups, OrderBook(spark, folder).orders)


def foods_by_ids(spark: SparkSession, folder: str, id_lists: DataFrame) -> DataFrame:
    """Resolve ``(order_id, food_ids)`` comma lists against the foods of ``folder``."""
    return od.foods_by_ids(id_lists, Tables(spark, folder).foods)
