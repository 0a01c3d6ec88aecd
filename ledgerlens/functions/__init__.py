"""Column expressions shared by the operators (all JVM-side built-ins)."""

from ledgerlens.functions.time import DAY, HOUR, MINUTE, day_number, epoch_seconds, parse_event_time
from ledgerlens.functions.geo import great_circle_km, speed_kmh
from ledgerlens.functions.math import ratio_or

__all__ = ["DAY", "HOUR", "MINUTE", "day_number", "epoch_seconds", "parse_event_time",
           "great_circle_km", "speed_kmh", "ratio_or"]
