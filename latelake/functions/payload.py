"""Typed access to the JSON payload text of an event."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(payload: Column, key: str) -> Column:
    """Text of a top-level payload key: a JSON string loses its quotes, a
    number keeps its spelling; a missing key, JSON null or NULL payload gives
    NULL."""
    return F.get_json_object(payload, f"$.{key}")


def strict_cast(text: Column, dtype: str, what: str) -> Column:
    """Cast text to ``dtype``; text that is present but does not convert fails
    the query rather than turning into NULL."""
    value = text.try_cast(dtype)
    bad = text.isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(
        F.concat(F.lit(f"payload {what} is not a {dtype}: "), text))).otherwise(value)


def payload_number(payload: Column, key: str, dtype: str = "double") -> Column:
    """A payload key as a number; ``"12.50"`` (a JSON string) reads as 12.5."""
    return strict_cast(payload_text(payload, key), dtype, key)
