"""Fixed schemas of every table the jobs read or write.

Nothing is inferred: each reader passes one of these to Spark.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
WIDE_MONEY = DecimalType(20, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, TS, INT = StringType(), LongType(), BooleanType(), TimestampType(), IntegerType()

RESTAURANTS = _schema(
    ("id", S), ("owner_id", S), ("name", S), ("description", S), ("address", S), ("phone", S),
    ("is_active", B), ("created_at", TS), ("updated_at", TS),
)
FOOD_CATEGORIES = _schema(
    ("id", S), ("restaurant_id", S), ("name", S), ("description", S), ("display_order", L),
    ("is_active", B), ("created_at", TS), ("updated_at", TS),
)
FOODS = _schema(
    ("id", S), ("restaurant_id", S), ("category_id", S), ("name", S), ("description", S),
    ("price", MONEY), ("is_available", B), ("created_at", TS), ("updated_at", TS),
)
MENU_CHANGES = _schema(
    ("change_id", S), ("ts", TS), ("seq", L), ("entity", S), ("op", S), ("id", S),
    ("restaurant_id", S), ("owner_id", S), ("category_id", S), ("name", S), ("description", S),
    ("address", S), ("phone", S), ("display_order", L), ("price", MONEY),
)
REQUESTED_ITEM = _schema(("food_id", S), ("quantity", L))
ORDER_REQUESTS = _schema(
    ("order_id", S), ("user_id", S), ("restaurant_id", S), ("items", ArrayType(REQUESTED_ITEM)),
    ("delivery_address", S), ("special_instructions", S), ("ts", TS), ("seq", L),
)
ORDER_COMMANDS = _schema(("command_id", S), ("order_id", S), ("status", S), ("ts", TS), ("seq", L))
TICKET_COMMANDS = _schema(("command_id", S), ("ticket_id", S), ("status", S), ("ts", TS), ("seq", L))
BILL_REQUESTS = _schema(
    ("request_id", S), ("order_id", S), ("action", S), ("payment_method", S), ("ts", TS), ("seq", L),
)
KITCHEN_TICKETS = _schema(
    ("id", S), ("order_id", S), ("restaurant_id", S), ("user_id", S), ("status", S), ("items", S),
    ("special_instructions", S), ("created_at", TS), ("updated_at", TS),
)
BUS_MESSAGES = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", S), ("partition", INT), ("offset", L),
    ("timestamp", TS),
)
USERS = _schema(
    ("id", S), ("email", S), ("role", S), ("is_active", B), ("last_verified_at", TS),
    ("created_at", TS), ("updated_at", TS),
)
AUTH_LOG = _schema(
    ("ts", TS), ("seq", L), ("kind", S), ("email", S), ("role", S), ("code_hash", S), ("token", S),
    ("user_id", S),
)

TABLES: dict[str, StructType] = {
    "restaurants": RESTAURANTS,
    "food_categories": FOOD_CATEGORIES,
    "foods": FOODS,
    "menu_changes": MENU_CHANGES,
    "order_requests": ORDER_REQUESTS,
    "order_commands": ORDER_COMMANDS,
    "ticket_commands": TICKET_COMMANDS,
    "bill_requests": BILL_REQUESTS,
    "kitchen_tickets": KITCHEN_TICKETS,
    "bus_messages": BUS_MESSAGES,
    "users": USERS,
    "auth_log": AUTH_LOG,
}

# Nested line shapes shared by orders, events and tickets.
TICKET_ITEM = _schema(("food_id", S), ("food_name", S), ("quantity", L))
TICKET_ITEMS = ArrayType(TICKET_ITEM)

# Fact tables as written to their folders (partition column last).
ORDER_FACTS = _schema(
    ("event_id", S), ("id", S), ("user_id", S), ("restaurant_id", S), ("status", S),
    ("total_amount", MONEY), ("delivery_address", S), ("special_instructions", S),
    ("created_at", TS), ("updated_at", TS), ("event_timestamp", TS), ("seq", L), ("month", INT),
)
ORDER_ITEM_FACTS = _schema(
    ("id", S), ("order_id", S), ("line_no", INT), ("food_id", S), ("food_name", S),
    ("food_description", S), ("quantity", L), ("unit_price", MONEY), ("subtotal", MONEY),
    ("created_at", TS), ("event_timestamp", TS), ("month", INT),
)
BILL_FACTS = _schema(
    ("event_id", S), ("id", S), ("order_id", S), ("user_id", S), ("restaurant_id", S),
    ("subtotal", MONEY), ("tax_amount", MONEY), ("discount_amount", MONEY), ("total_amount", MONEY),
    ("status", S), ("payment_method", S), ("paid_at", TS), ("created_at", TS),
    ("event_timestamp", TS), ("seq", L), ("month", INT),
)
