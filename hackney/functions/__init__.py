"""Column builders used by the operators; all run inside the JVM as Spark built-ins."""

from hackney.functions.geo import (great_circle_km, grid_cell, grid_index, usable, valid_lat,
                                   valid_lon)
from hackney.functions.text import is_blank, normalize_name, trim_blank_upper, trim_spaces_upper
from hackney.functions.time import (calendar_date, day_part, day_part_rank, minutes_between,
                                    month_label, strict_timestamp)

__all__ = [
    "calendar_date", "day_part", "day_part_rank", "great_circle_km", "grid_cell", "grid_index",
    "is_blank", "minutes_between", "month_label", "normalize_name", "strict_timestamp",
    "trim_blank_upper", "trim_spaces_upper", "usable", "valid_lat", "valid_lon",
]
