import datetime
import decimal
import json


def canon(v):
    """A comparable, hashable form of a cell from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _key(row):
    return json.dumps(row, default=str)


def rows_of(records):
    return sorted((canon(tuple(r)) for r in records), key=_key)


def ts(text):
    return datetime.datetime.fromisoformat(text) if text else None
