"""Decoding, routing and deduplicating bus messages; building outgoing events.

A raw message is checked in the order a consumer meets the problems: empty
value, invalid UTF-8, not a JSON object, no text ``event_type``, unknown
type (ignored), then the typed payload of a known type.  Types are checked
exactly: ``from_json`` alone would silently coerce numbers into strings, so
a VARIANT of the message settles what could be either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.checks import MONEY_PATTERN, is_true, is_uuid, rfc3339_to_timestamp
from tavola.functions.encode import money_text, rfc3339_text, to_json_text
from tavola.functions.ids import stable_id
from tavola.functions.ordering import first_per_key

ORDER_TOPIC = "order.events"
BILL_TOPIC = "bill.events"
MENU_TOPIC = "menu.events"
USER_TOPIC = "user.events"
CONSUMED_TOPICS = (ORDER_TOPIC, BILL_TOPIC)

ORDER_PLACED = "order.placed"
STATUS_UPDATED = "order.status_updated"
BILL_GENERATED = "bill.generated"
BILL_PAID = "bill.paid"
KNOWN_TYPES = (ORDER_PLACED, STATUS_UPDATED, BILL_GENERATED, BILL_PAID)

# Payment methods a bill.paid event may carry (exact, lower case).
PAYMENT_METHODS = ("cash", "card", "upi")

# Dead-letter reasons, in the order they are tested.
EMPTY_PAYLOAD = "empty_payload"
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
MISSING_EVENT_TYPE = "missing_event_type"
INVALID_PAYLOAD = "invalid_payload"

VALID, IGNORED, DEAD = "valid", "ignored", "dead"

def _maybe_no_text(text: Column) -> Column:
    """Whether a field read as text may be a number, a truth value, an object or an array in the JSON."""
    return is_true(text.rlike(r"^(-?\d[\d.eE+-]*\z|true\z|false\z|[{\[])"))


def _is_text(node: Column) -> Column:
    return is_true(F.schema_of_variant(node) == "STRING")


def _is_optional_text(node: Column) -> Column:
    kind = F.schema_of_variant(node)
    return kind.isNull() | kind.isin("STRING", "VOID")


def _money(text: Column, node: Column) -> Column:
    """The amount in a JSON number or a text that holds one; null if it is none or too large.

    ``text`` may have lost digits of a long number, so what needs rounding is taken from ``node``.
    """
    return F.when(text.rlike(r"^-?\d+(\.\d\d?)?\z"), text.try_cast("decimal(10,2)")).when(
        text.rlike(MONEY_PATTERN), F.try_variant_get(node, "$", "decimal(10,2)"))


def distinct_messages(raw: DataFrame, topics: Sequence[str] = CONSUMED_TOPICS) -> DataFrame:
    """One row per (topic, partition, offset) of the given topics; rows read twice count once."""
    return raw.filter(F.col("topic").isin(*topics)).dropDuplicates(["topic", "partition", "offset"])


# Envelope and payload fields: (column, JSON path, kind of check).
_FIELDS = [
    ("event_id", "$.event_id", "id"),
    ("event_type", "$.event_type", "text"),
    ("event_ts", "$.timestamp", "time"),
    ("order_id", "$.data.order_id", "id"),
    ("user_id", "$.data.user_id", "id"),
    ("restaurant_id", "$.data.restaurant_id", "id"),
    ("bill_id", "$.data.bill_id", "id"),
    ("total_amount", "$.data.total_amount", "money"),
    ("subtotal", "$.data.subtotal", "money"),
    ("tax_amount", "$.data.tax_amount", "money"),
    ("discount_amount", "$.data.discount_amount", "money"),
    ("delivery_address", "$.data.delivery_address", "optional_text"),
    ("special_instructions", "$.data.special_instructions", "optional_text"),
    ("placed_at", "$.data.placed_at", "time"),
    ("old_status", "$.data.old_status", "text"),
    ("new_status", "$.data.new_status", "text"),
    ("updated_at", "$.data.updated_at", "time"),
    ("payment_method", "$.data.payment_method", "text"),
    ("paid_at", "$.data.paid_at", "time"),
]
_REQUIRED = {
    ORDER_PLACED: ["order_id", "user_id", "restaurant_id", "total_amount", "delivery_address",
                   "special_instructions", "placed_at"],
    STATUS_UPDATED: ["order_id", "restaurant_id", "old_status", "new_status", "updated_at"],
    BILL_GENERATED: ["bill_id", "order_id", "restaurant_id", "user_id", "subtotal", "tax_amount",
                     "discount_amount", "total_amount"],
    BILL_PAID: ["bill_id", "order_id", "restaurant_id", "user_id", "total_amount", "payment_method", "paid_at"],
}


def _struct_type(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {kind}' for name, kind in fields.items())}>"


#: An order line.  A bigint is read from nothing but a whole JSON number.
_ITEM = dict.fromkeys(["food_id", "food_name", "food_description"], "string") | {
    "quantity": "bigint", "unit_price": "string", "subtotal": "string"}
_DATA = {path.removeprefix("$.data."): "string" for _, path, _ in _FIELDS if path.startswith("$.data.")}
_MESSAGE_TYPE = _struct_type({
    "event_id": "string", "event_type": "string", "timestamp": "string",
    "data": _struct_type({**_DATA, "items": f"array<{_struct_type(_ITEM)}>"}),
})


def _typed_item(x: Column, i: Column) -> Column:
    nodes = F.try_variant_get("_pair", "$[0].data.items", "array<struct<unit_price: variant, subtotal: variant>>")
    money = ("unit_price", "subtotal")
    return F.struct(*[(_money(x[name], F.get(nodes, i)[name]) if name in money else x[name]).alias(name) for name in _ITEM])


def _item_ok(x: Column) -> Column:
    ok = is_uuid(x["food_id"])
    for name in ("food_name", "quantity", "unit_price", "subtotal"):
        ok = ok & x[name].isNotNull()
    return ok


def _item_texts_ok() -> Column:
    """Whether names and descriptions of order lines are text in the JSON."""
    unsure = F.exists("_m.data.items", lambda x: _maybe_no_text(x["food_name"]) | _maybe_no_text(x["food_description"]))
    nodes = F.try_variant_get("_pair", "$[0].data.items", "array<struct<food_name: variant, food_description: variant>>")
    exact = F.forall(nodes, lambda x: _is_text(x["food_name"]) & _is_optional_text(x["food_description"]))
    return F.when(unsure, is_true(exact)).otherwise(True)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Label every message ``valid``, ``ignored`` (unknown type) or ``dead`` with a reason,
    and extract the typed fields of the four known event types (null where absent).

    A message is parsed twice: as a VARIANT, which tells whether it is JSON and of which type each value is,
    and into text fields, which is much faster than taking the VARIANT apart.  Only fields whose text could
    also be a number or the like are looked up in the VARIANT.
    """
    message = ["topic", "partition", "offset", "timestamp", "key", "value"]
    text = F.col("value").cast("string")
    texts = messages.select(
        *message,
        (F.col("value").isNull() | (F.length("value") == 0)).alias("_empty"),
        is_true(F.is_valid_utf8(text)).alias("_utf8"),
    )
    # The parser stops after the first value, so the text is read as the first of two array
    # elements: whatever follows the value then breaks the array or moves the second element.
    whole = F.when(~F.col("_empty") & F.col("_utf8"), F.concat(F.lit("["), text, F.lit(',"~end"]')))
    parsed = texts.select(*message, "_empty", "_utf8", F.try_parse_json(whole).alias("_pair"))
    ended = F.try_variant_get("_pair", "$[1]", "string") == "~end"
    # Looking up what is not there is slow, so only a text that could hold the same mark is searched for a third element.
    marked = text.contains("~end") | text.contains("\\u")
    ended = ended & (~marked | F.try_variant_get("_pair", "$[2]", "variant").isNull())
    objects = parsed.select(
        *message, "_empty", "_utf8", "_pair", F.when(ended & text.rlike(r"^[ \t\r\n]*\{"), text).alias("_text"))
    nodes = objects.select(
        *message, "_empty", "_utf8", "_pair", F.col("_text").isNotNull().alias("_object"), F.from_json("_text", _MESSAGE_TYPE).alias("_m"))
    values, checks = {}, {}
    for name, path, kind in _FIELDS:
        values[name] = value = F.col(path.replace("$", "_m"))
        node = F.try_variant_get("_pair", path.replace("$", "$[0]"), "variant")
        if kind == "id":
            checks[name] = is_uuid(value)
        elif kind == "text":
            checks[name] = F.when(_maybe_no_text(value), _is_text(node)).otherwise(value.isNotNull())
        elif kind == "optional_text":
            checks[name] = F.when(_maybe_no_text(value), _is_optional_text(node)).otherwise(True)
        elif kind == "money":
            values[name] = _money(value, node)
        else:
            values[name] = rfc3339_to_timestamp(value)
    read = nodes.select(
        *message, "_empty", "_utf8", "_object",
        *[values[name].alias(name) for name, _, _ in _FIELDS],
        *[check.alias(f"_ok_{name}") for name, check in checks.items()],
        F.transform("_m.data.items", _typed_item).alias("items"), _item_texts_ok().alias("_ok_item_texts"),
    )
    typed = read.withColumns({
        **{f"_ok_{name}": F.col(name).isNotNull() for name, _, _ in _FIELDS if name not in checks},
        "_ok_items": F.col("_ok_item_texts") & is_true(F.forall("items", _item_ok)),
    })
    event_type = F.when(F.col("_ok_event_type"), F.col("event_type"))

    def all_ok(names: list[str]) -> Column:
        out = F.col("_ok_event_id") & F.col("_ok_event_ts")
        for n in names:
            out = out & F.col(f"_ok_{n}")
        return out

    payload_ok = (
        F.when(event_type == ORDER_PLACED, all_ok(_REQUIRED[ORDER_PLACED]) & F.col("_ok_items"))
        .when(event_type == STATUS_UPDATED, all_ok(_REQUIRED[STATUS_UPDATED]))
        .when(event_type == BILL_GENERATED, all_ok(_REQUIRED[BILL_GENERATED]))
        .when(event_type == BILL_PAID, all_ok(_REQUIRED[BILL_PAID])
              & is_true(F.col("payment_method").isin(*PAYMENT_METHODS)))
        .otherwise(F.lit(False))
    )

    def outcome(status: str, reason: str | None) -> Column:
        return F.struct(F.lit(status).alias("s"), F.lit(reason).cast("string").alias("r"))

    status_reason = (
        F.when(F.col("_empty"), outcome(DEAD, EMPTY_PAYLOAD))
        .when(~F.col("_utf8"), outcome(DEAD, INVALID_UTF8))
        .when(~F.col("_object"), outcome(DEAD, INVALID_JSON))
        .when(event_type.isNull(), outcome(DEAD, MISSING_EVENT_TYPE))
        .when(~event_type.isin(*KNOWN_TYPES), outcome(IGNORED, None))
        .when(~payload_ok, outcome(DEAD, INVALID_PAYLOAD))
        .otherwise(outcome(VALID, None))
    )
    fields = [name for name, _, _ in _FIELDS if name != "event_type"]
    # The status is emitted through a one-row ``inline``: filters on it cannot be pushed
    # below the generator, so the optimizer never copies the whole classification into
    # a filter condition, and every row is classified exactly once.
    return typed.select(
        "topic", "partition", "offset", "timestamp", "key", "value", event_type.alias("event_type"), *fields,
        "items", F.inline(F.array(status_reason)),
    ).withColumnsRenamed({"s": "decode_status", "r": "reason"})


def valid_events(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("decode_status") == VALID).drop("value", "key", "reason", "decode_status")


def decode_events(raw: DataFrame) -> DataFrame:
    """Typed events of the order and bill topics that the consumers accept, one per message."""
    return valid_events(classify_messages(distinct_messages(raw)))



def dead_letters(classified: DataFrame, *further: str) -> DataFrame:
    """Every undecodable message with the first reason it fails, its raw bytes and ``further`` columns."""
    return classified.filter(F.col("decode_status") == DEAD).select("topic", "partition", "offset", "reason", "value", *further)


def of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(F.col("event_type") == event_type)


def routed_status_updates(events: DataFrame) -> DataFrame:
    """The typed order.status_updated table: one row per valid message, copies included."""
    return of_type(events, STATUS_UPDATED).select(
        "partition", "offset", "event_id", "event_ts", "order_id", "restaurant_id",
        "old_status", "new_status", "updated_at",
    )


def route_events(events: DataFrame) -> dict[str, DataFrame]:
    """One typed table per known event type; unknown types were already dropped by decoding."""
    common = ["topic", "partition", "offset", "event_id", "event_ts"]
    return {
        ORDER_PLACED: of_type(events, ORDER_PLACED).select(
            *common, "order_id", "user_id", "restaurant_id", "total_amount", "items",
            "delivery_address", "special_instructions", "placed_at"),
        STATUS_UPDATED: routed_status_updates(events),
        BILL_GENERATED: of_type(events, BILL_GENERATED).select(
            *common, "bill_id", "order_id", "restaurant_id", "user_id", "subtotal", "tax_amount",
            "discount_amount", "total_amount"),
        BILL_PAID: of_type(events, BILL_PAID).select(
            *common, "bill_id", "order_id", "restaurant_id", "user_id", "total_amount",
            "payment_method", "paid_at"),
    }


def first_copies(events: DataFrame) -> DataFrame:
    """Drop redelivered copies: per event_id keep the smallest (topic, partition, offset).

    Copies of an event carry the same value, hence the same order id, so the
    window is keyed by (order_id, event_id) and reuses an order-id partitioning.
    """
    return first_per_key(events, ["order_id", "event_id"], [F.col("topic"), F.col("partition"), F.col("offset")])


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id with the first copy's position and the number of copies.

    A single aggregation: partial aggregates are combined map-side, so an event
    delivered many times sends one partial row per task, not every copy.
    """
    first = F.min(F.struct("topic", "partition", "offset", "event_type", "event_ts", "order_id"))
    return (
        events.groupBy("event_id")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
        .select("event_id", "_f.event_type", "_f.event_ts", "_f.order_id", "_f.topic", "_f.partition",
                "_f.offset", "copies")
    )


# ---------------------------------------------------------------- outgoing events

def envelope(event_id: Column, event_type: str, timestamp: Column, data: Column) -> Column:
    """The JSON envelope ``{event_id, event_type, timestamp, data}`` as text."""
    return to_json_text(
        F.struct(
            event_id.alias("event_id"),
            F.lit(event_type).alias("event_type"),
            rfc3339_text(timestamp).alias("timestamp"),
            data.alias("data"),
        )
    )


def order_placed_events(orders: DataFrame) -> DataFrame:
    """order.placed per placed order; ``orders`` holds the header and nested ``lines``."""
    def item(x: Column) -> Column:
        return F.struct(
            x["food_id"].alias("food_id"), x["food_name"].alias("food_name"),
            x["food_description"].alias("food_description"), x["quantity"].alias("quantity"),
            money_text(x["unit_price"]).alias("unit_price"), money_text(x["subtotal"]).alias("subtotal"),
        )

    data = F.struct(
        F.col("order_id"), F.col("user_id"), F.col("restaurant_id"),
        money_text("total_amount").alias("total_amount"),
        F.transform("lines", item).alias("items"),
        F.col("delivery_address"), F.col("special_instructions"),
        rfc3339_text("created_at").alias("placed_at"),
    )
    return orders.select(
        "order_id",
        F.col("order_id").alias("key"),
        F.lit(ORDER_TOPIC).alias("topic"),
        envelope(stable_id(ORDER_PLACED, "order_id"), ORDER_PLACED, F.col("created_at"), data).alias("value"),
    )
