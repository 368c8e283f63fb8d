"""Wind text parsing for hourly forecast periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyrogrid.functions.text import strip_ws

# The 16 compass points and their bearings in degrees, 22.5 degrees apart, clockwise from north.
COMPASS_DEGREES = {
    "N": 0.0, "NNE": 22.5, "NE": 45.0, "ENE": 67.5,
    "E": 90.0, "ESE": 112.5, "SE": 135.0, "SSE": 157.5,
    "S": 180.0, "SSW": 202.5, "SW": 225.0, "WSW": 247.5,
    "W": 270.0, "WNW": 292.5, "NW": 315.0, "NNW": 337.5,
}

# An unsigned number: digits, optionally followed by a dot and more digits.
UNSIGNED_NUMBER = r"([0-9]+([.][0-9]+)?)"


def wind_speed_mph(c: Column | str) -> Column:
    """Mean of every unsigned number in the text ('5 to 10 mph' gives 7.5); NULL if none."""
    col = F.col(c) if isinstance(c, str) else c
    nums = F.regexp_extract_all(col, F.lit(UNSIGNED_NUMBER), 1)
    total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(nums) > 0, total / F.size(nums))


def wind_direction_deg(c: Column | str) -> Column:
    """Bearing of a compass point after trimming and upper-casing; anything else is NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in COMPASS_DEGREES.items() for x in kv])
    return F.try_element_at(lookup, F.upper(strip_ws(c)))
