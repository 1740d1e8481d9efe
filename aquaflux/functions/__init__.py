"""Column expressions used across the package; all stay JVM-side."""

from aquaflux.functions.metrics import (
    alert_flag,
    count_alerts,
    rounded_mean,
    rounded_pct,
)
from aquaflux.functions.parsing import (
    is_json_object,
    parse_event_time,
    parse_measure,
)

__all__ = [
    "alert_flag",
    "count_alerts",
    "is_json_object",
    "parse_event_time",
    "parse_measure",
    "rounded_mean",
    "rounded_pct",
]
