"""Regional weather: the latest good forecast of each fire-active region, as daily weather.

Active regions come from the gridded detections; each one's newest good fetch
is chosen with one ``max_by`` aggregation and checkpointed (a row per region), so that
only the chosen fetches are flattened, typed and summarised per region and local day. Failed fetches become error
rows. The CSV output is replaced only when the new result has rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyrogrid.operators.weather import daily_weather, hourly_weather, latest_fetch_per_region
from pyrogrid.session import ensure_checkpoint_dir
from pyrogrid.sources import forecasts as fc
from pyrogrid.sources.sinks import write_csv
from pyrogrid.sources.weather import write_weather_csv

log = logging.getLogger(__name__)


@dataclass
class RegionalWeather:
    hourly: DataFrame
    errors: DataFrame
    daily: DataFrame


def active_regions(gridded: DataFrame) -> DataFrame:
    """Regions holding at least one gridded detection (at most one row per region)."""
    return gridded.select("region_id").distinct()


def regional_weather(gridded: DataFrame, responses: DataFrame, active: DataFrame | None = None) -> RegionalWeather:
    """Tables of the weather job: hourly rows, error rows and daily weather.

    The newest good fetch of each active region is chosen here; the tables are lazy.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    active = active_regions(gridded) if active is None else active
    latest = latest_fetch_per_region(fc.good_fetches(responses)).join(active, "region_id", "left_semi")
    chosen = responses.join(latest.select("response_id").checkpoint(), "response_id", "left_semi")
    hourly = hourly_weather(fc.forecast_periods(chosen))
    return RegionalWeather(hourly, fc.forecast_errors(responses), daily_weather(hourly))


def run_weather_job(spark: SparkSession, gridded: DataFrame, responses: DataFrame,
                    out_dir: str) -> tuple[RegionalWeather, dict[str, int], bool]:
    """Write error rows and (when non-empty) daily weather under ``out_dir``; report counts."""
    # The job acts several times (errors, counts, weather); the active-region set is
    # tiny, so it is checkpointed once instead of re-reading the detections each time.
    ensure_checkpoint_dir(spark)
    tables = regional_weather(gridded, responses, active_regions(gridded).checkpoint())
    err_obs = Observation("forecast_errors")
    write_csv(tables.errors.observe(err_obs, F.count(F.lit(1)).alias("rows")), f"{out_dir}/forecast_errors")
    hourly_rows = tables.hourly.count()
    written = write_weather_csv(tables.daily, f"{out_dir}/weather_daily")
    counts = {"hourly": hourly_rows, "forecast_errors": err_obs.get["rows"]}
    log.info("weather run %s: row counts %s; daily weather %s", out_dir, counts,
             "written" if written else "kept from the previous run (new result empty)")
    return tables, counts, written
