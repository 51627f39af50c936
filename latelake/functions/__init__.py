"""Column expressions shared by the operators."""

from latelake.functions.hashing import hash60, hash_bucket
from latelake.functions.money import CENTS, exact_sum, to_cents, ratio_half_away
from latelake.functions.payload import payload_number, payload_text, strict_cast
from latelake.functions.times import (
    add_micros,
    add_seconds,
    epoch_instant,
    hour_boundaries_crossed,
    ntz,
    parse_event_time,
    seconds_between,
)

__all__ = [
    "hash60", "hash_bucket", "CENTS", "exact_sum", "to_cents", "ratio_half_away",
    "payload_number", "payload_text", "strict_cast", "add_micros", "add_seconds",
    "epoch_instant", "hour_boundaries_crossed", "ntz", "parse_event_time",
    "seconds_between",
]
