"""Build small raw feed frames from dicts (unlisted columns are NULL)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from marginflow.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def lines_json(*items: tuple) -> str:
    """JSON line items from (sku, quantity, price) tuples."""
    return json.dumps([{"title": f"t-{s}", "sku": s, "quantity": q, "price": str(p)} for s, q, p in items])


def actions_json(*pairs: tuple) -> str:
    return json.dumps([{"action_type": t, "value": None if v is None else str(v)} for t, v in pairs])


def frame(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    for row in rows:
        unknown = set(row) - set(schema.fieldNames())
        assert not unknown, unknown
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def write_feeds(spark, folder: str, **feeds: list[dict]) -> str:
    """Store all raw feeds, those not named without rows; returns their folder."""
    for name in RAW_SCHEMAS:
        frame(spark, name, feeds.get(name, [])).write.parquet(f"{folder}/feeds/{name}.parquet")
    return f"{folder}/feeds"
