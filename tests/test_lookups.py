"""Catalog checks, lists and look-ups on small hand-made rows."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from tavola.operators import orders as od
from tavola.operators import users as us
from tavola.sources.schemas import FOOD_CATEGORIES, FOODS, RESTAURANTS, USERS

T0 = datetime(2026, 3, 2, 12, 0)
CHANGE = "change_id string, entity string, op string, restaurant_id string, owner_id string, category_id string, name string, phone string, price decimal(10,2)"


@pytest.fixture(scope="module")
def restaurants(spark):
    return spark.createDataFrame([
        ("r1", "o1", "Old", None, None, None, False, T0, T0),
        ("r2", "o1", "New", None, None, None, True, T0 + timedelta(days=1), T0),
        ("r4", "o1", "Same day", None, None, None, True, T0 + timedelta(days=1), T0),
        ("r3", "o2", "Other", None, None, None, None, None, T0),
    ], RESTAURANTS)


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame([
        ("c1", "r1", "Mains", None, 2, True, T0, T0), ("c2", "r1", "Starters", None, 1, True, T0, T0),
        ("c3", "r1", "Closed", None, 0, False, T0, T0), ("c4", "r1", "Unordered", None, None, True, T0, T0),
        ("c5", "r2", "Drinks", None, 1, None, T0, T0),
    ], FOOD_CATEGORIES)


@pytest.fixture(scope="module")
def foods(spark):
    return spark.createDataFrame([
        ("f1", "r1", "c1", "curry", None, Decimal("5.00"), True, T0, T0), ("f2", "r1", "c1", "Bread", None, Decimal("1.00"), True, T0, T0),
        ("f3", "r1", "c2", "Soup", None, Decimal("2.00"), False, T0, T0), ("f4", "r1", "c2", "Bread", None, Decimal("1.50"), True, T0, T0),
    ], FOODS)


def _outcomes(df):
    return {r.change_id: r.outcome for r in df.collect()}


def test_users_verified_too_long_ago(spark):
    users = spark.createDataFrame([
        (name, f"{name}@x.io", "user", active, at, T0, T0) for name, active, at in [
            ("edge", True, T0 - timedelta(hours=24)), ("late", True, T0 - timedelta(hours=24, seconds=1)),
            ("off", False, T0 - timedelta(days=9)), ("never", True, None)]
    ], USERS)
    assert [r.id for r in us.inactive_users(users, T0, hours=24).collect()] == ["late"]


def test_login_events_leave_out_inactive_accounts(spark):
    tries = spark.createDataFrame([(1, "a@x.io", T0, "ok"), (2, "b@x.io", T0, "ok"), (3, "a@x.io", T0, "wrong_code")], "seq long, email string, ts timestamp, outcome string")
    accounts = spark.createDataFrame([("u1", "a@x.io", "owner", True), ("u2", "b@x.io", "user", False)], "id string, email string, role string, is_active boolean")
    judged = us.login_outcomes(tries, accounts)
    assert {r.seq: r.outcome for r in judged.collect()} == {1: "ok", 2: "forbidden", 3: "wrong_code"}
    assert [(r.seq, r.user_id, r.role) for r in us.login_events(judged).collect()] == [(1, "u1", "owner")]


def test_orders_are_shown_to_their_user_alone(spark):
    line = "struct<line_no: int, food_id: string, food_name: string, quantity: int, unit_price: decimal(10,2), subtotal: decimal(10,2)>"
    orders = spark.createDataFrame(
        [("a", "u1", "PENDING", Decimal("2.00"), T0, [(1, "f1", "Soup", 2, Decimal(1), Decimal(2))])],
        f"order_id string, user_id string, status string, total_amount decimal(10,2), created_at timestamp, lines array<{line}>")
    asked = spark.createDataFrame([("a", "u1"), ("a", "u1"), ("a", "u2"), ("b", "u1"), ("a", None)], "order_id string, requester string")
    found = {(r.order_id, r.requester): (r.outcome, r["items"] and r["items"][0].food_name) for r in od.order_details(asked, orders).collect()}
    assert found == {("a", "u1"): ("found", "Soup"), ("a", "u2"): ("forbidden", None), ("b", "u1"): ("not_found", None), ("a", None): ("forbidden", None)}


def test_listed_foods_are_resolved_once(spark, foods):
    lists = spark.createDataFrame([("a", "f1, f3,f1,,f9"), ("b", None), ("c", "")], "order_id string, food_ids string")
    assert sorted((r.order_id, r.food_id, r.is_available) for r in od.foods_by_ids(lists, foods).collect()) == [("a", "f1", True), ("a", "f3", False)]
