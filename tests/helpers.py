"""Small builders for test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from tavola.sources.schemas import BUS_MESSAGES

T0 = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)


def uid(n: int) -> str:
    """A UUID-shaped id from a number."""
    return f"00000000-0000-4000-8000-{n:012d}"


def bus_rows(values, topic: str = "order.events", partition: int = 0, start: int = 0):
    rows = []
    for i, v in enumerate(values):
        raw = v if isinstance(v, (bytes, type(None))) else json.dumps(v).encode()
        rows.append((None, bytearray(raw) if raw is not None else None, topic, partition, start + i, T0))
    return rows


def bus_frame(spark, rows):
    return spark.createDataFrame(rows, BUS_MESSAGES)


def envelope(event_id: int, event_type: str, ts: str, data: dict) -> dict:
    return {"event_id": uid(event_id), "event_type": event_type, "timestamp": ts, "data": data}


def placed(event_id: int, order: int, restaurant: int, items: list[tuple[int, str, int, str]], ts: str,
           total: str | None = None, user: int = 900) -> dict:
    lines = [
        {"food_id": uid(f), "food_name": name, "food_description": None, "quantity": q, "unit_price": price,
         "subtotal": str(Decimal(price) * q)}
        for f, name, q, price in items
    ]
    amount = total if total is not None else str(sum(Decimal(x["subtotal"]) for x in lines))
    return envelope(event_id, "order.placed", ts, {
        "order_id": uid(order), "user_id": uid(user), "restaurant_id": uid(restaurant), "total_amount": amount,
        "items": lines, "delivery_address": None, "special_instructions": None, "placed_at": ts,
    })


def status(event_id: int, order: int, restaurant: int, old: str, new: str, ts: str) -> dict:
    return envelope(event_id, "order.status_updated", ts, {
        "order_id": uid(order), "restaurant_id": uid(restaurant), "old_status": old, "new_status": new,
        "updated_at": ts,
    })
