"""Small made-up topic dumps for tests, written as parquet files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

FEED = pa.schema([("key", pa.string()), ("value", pa.string()), ("partition", pa.int32()),
                  ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def record(key, value, offset, arrival, partition=0):
    if isinstance(value, dict):
        value = json.dumps(value)
    return {"key": key, "value": value, "partition": partition, "offset": offset, "timestamp": t(arrival)}


def order(oid, created, price=10.0, items=(), user=1, lat="12.97", lon="77.60"):
    # Made-up order, in the producer's JSON shape.
    return {"id": oid, "createdAt": created, "userId": user, "price": price,
            "items": [{"productId": p, "quantity": q, "price": pr} for p, q, pr in items],
            "deliveryLat": lat, "deliveryLon": lon}


def status(oid, updated, text):
    return {"id": oid, "updatedAt": updated, "status": text}


def product(pid, name, price, category="pizza", image=None):
    return {"id": pid, "name": name, "description": "", "category": category, "price": price,
            "image": image, "created_at": "2026-03-01T00:00:00Z", "updated_at": 1772323200000}


def change(pid, op, ts_ms, after=None, before=None):
    return {"payload": {"before": before, "after": after, "op": op, "ts_ms": ts_ms, "source": {"db": "shop"}}}


def folder(**topics) -> str:
    """A folder with one parquet file per topic; missing topics are empty."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("order_feed", "status_feed", "ping_feed", "dispatch_feed", "issue_feed", "menu_changes"):
        rows = topics.get(name, [])
        table = pa.Table.from_pylist(rows, schema=FEED)
        pq.write_table(table, os.path.join(path, f"{name}.parquet"))
    menu = topics.get("menu_items", [])
    pq.write_table(pa.Table.from_pylist(menu, schema=pa.schema([
        ("id", pa.int64()), ("name", pa.string()), ("description", pa.string()), ("category", pa.string()),
        ("price", pa.float64()), ("image", pa.string())])), os.path.join(path, "menu_items.parquet"))
    diners = topics.get("diners", [])
    pq.write_table(pa.Table.from_pylist(diners, schema=pa.schema([
        ("id", pa.int64()), ("lat", pa.decimal128(10, 8)), ("lon", pa.decimal128(10, 8))])),
        os.path.join(path, "diners.parquet"))
    return path


def in_folders(source: str) -> str:
    """The same topics, each as a folder of parquet files."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(source):
        table = pq.read_table(os.path.join(source, name))
        os.mkdir(os.path.join(path, name))
        for part, first in enumerate(range(0, max(1, len(table)), 2)):
            pq.write_table(table.slice(first, 2), os.path.join(path, name, f"part-{part:05}.parquet"))
    return path
