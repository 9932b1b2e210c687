"""Cursor helpers. A cursor is a driving-column value held outside Spark, in table state or as a poll boundary."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.errors import ConfigurationError
from siltworks.functions.dates import clock_time

CursorValue = datetime | date | int | float | Decimal | bytes | str

_PARSERS = {
    "datetime": datetime.fromisoformat,
    "date": date.fromisoformat,
    "bool": "True".__eq__,
    "int": int,
    "float": float,
    "Decimal": Decimal,
    "bytes": bytes.fromhex,
    "str": str,
}


def cursor_literal(value: CursorValue) -> Column:
    """Return the cursor as a literal, allowing predicate pushdown to a file scan or database."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return clock_time(value)
    return F.lit(value)


def serialize_cursor(value: CursorValue | None) -> str | None:
    """Serialize a cursor as `type:value`, preserving its type and precision in JSON."""
    if value is None:
        return None
    type_name = "datetime" if isinstance(value, datetime) else type(value).__name__
    return f"{type_name}:{value.hex() if isinstance(value, bytes) else value}"


def cursor_from_text(text: str | None) -> CursorValue | None:
    if text is None:
        return None
    type_name, _, value = text.partition(":")
    return _PARSERS[type_name](value)


def coerce_to_cursor_type(cursor: CursorValue, value: CursorValue) -> CursorValue:
    """Coerce a value or its string form to the cursor's type. Naive datetimes are treated as UTC."""
    type_name = serialize_cursor(cursor).partition(":")[0]
    text = serialize_cursor(value).partition(":")[2]
    try:
        parsed = _PARSERS[type_name](text)
    except (ValueError, ArithmeticError) as error:
        raise ConfigurationError(
            f"{text!r} is not a value like the cursor, which is {cursor!r}."
        ) from error
    if not isinstance(parsed, datetime):
        return parsed
    parsed_utc = parsed.astimezone(UTC) if parsed.tzinfo else parsed
    return parsed_utc.replace(tzinfo=UTC if cursor.tzinfo else None)
