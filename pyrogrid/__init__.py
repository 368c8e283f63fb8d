"""pyrogrid: gridded wildfire risk analytics on Spark DataFrames.

Satellite fire detections are cleaned, binned into a regular latitude/longitude
grid, aggregated per cell and day, joined to burning-neighbour counts and daily
regional weather, and scored for next-day fire risk. Every step is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
data stays distributed from scan to sink.
"""

from pyrogrid.operators.grid import GridSpec
from pyrogrid.operators.risk import RiskModel

__all__ = ["GridSpec", "RiskModel"]
