"""Column expressions shared by the operators. All run inside the JVM."""

from roadlens.functions.geo import haversine_km
from roadlens.functions.ids import md5_prefix_uint, uuid_from_text, content_uuid
from roadlens.functions.numeric import narrow_float, round_half_away
from roadlens.functions.timefmt import (
    ISO_PATTERN,
    epoch_micros_ntz,
    iso_text,
    parse_event_time,
)

__all__ = [
    "ISO_PATTERN",
    "content_uuid",
    "epoch_micros_ntz",
    "haversine_km",
    "iso_text",
    "md5_prefix_uint",
    "narrow_float",
    "parse_event_time",
    "round_half_away",
    "uuid_from_text",
]
