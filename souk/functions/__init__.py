"""Column expressions shared by the jobs; all run inside whole-stage codegen."""

from souk.functions.columns import (
    days_between, haversine_km, is_unparseable_time, parse_time, round_half_up_decimal,
    to_decimal,
)

__all__ = [
    "days_between", "haversine_km", "is_unparseable_time", "parse_time",
    "round_half_up_decimal", "to_decimal",
]
