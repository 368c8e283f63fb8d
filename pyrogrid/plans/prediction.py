"""Next-day fire prediction: raw detections and daily weather to scored cells.

``build_prediction`` is the lazy plan: clean -> fit grid -> bin -> daily
features -> burning neighbours -> target dates -> weather -> score.
``run_prediction_job`` adds the job around it: gridded detections staged as
Parquet partitioned by region, the topology tables staged beside them, and
predictions and daily features written as CSV, all overwriting, so a rerun
after a stop leaves the same outputs.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyrogrid.operators import features as feat
from pyrogrid.operators import grid as g
from pyrogrid.operators.detections import (DEFAULT_BOX, StudyBox, clean_detections, fire_measures, require_rows,
                                           surviving_corners)
from pyrogrid.operators.risk import RiskModel, predict
from pyrogrid.session import ensure_checkpoint_dir
from pyrogrid.sources.sinks import stage_parquet, write_csv
from pyrogrid.sources.weather import read_weather_daily

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionOptions:
    """Parameters of a prediction run.

    ``horizon`` is "observed" (the next date present in the data) or "calendar"
    (date + 1). ``window_days`` keeps only the latest N calendar days of clean
    detections. ``grid`` fixes the grid; by default it is fitted to the data.
    ``checkpoint_daily`` writes the daily table (small: bounded by burning cells x
    days) to the checkpoint folder, so the scan, cleaning and aggregation run once
    for all the branches that read it and survive the loss of an executor.
    """

    cell_size: float = g.DEFAULT_CELL_SIZE
    n_regions: int = g.DEFAULT_REGIONS
    model: RiskModel = field(default_factory=RiskModel)
    horizon: str = "observed"
    include_unburned: bool = False
    window_days: int | None = None
    box: StudyBox | None = DEFAULT_BOX
    grid: g.GridSpec | None = None
    checkpoint_daily: bool = True


@dataclass
class PredictionPlan:
    grid: g.GridSpec
    clean: DataFrame
    gridded: DataFrame
    daily: DataFrame
    neighbors: DataFrame
    dates: DataFrame
    predictions: DataFrame


def latest_window(clean: DataFrame, days: int, locations: DataFrame | None = None) -> DataFrame:
    """Clean detections of the ``days`` calendar days ending at the latest clean date.

    ``locations`` (some cleaned coordinates and dates, the latest among them) is the cheaper input
    for finding the latest date; only that one date reaches the driver.
    """
    latest = (locations if locations is not None else clean).agg(F.max("date")).first()[0]
    start = latest - dt.timedelta(days=days - 1)
    return clean.filter(F.col("date").between(F.lit(start), F.lit(latest)))


def plan_from_gridded(clean: DataFrame, gridded: DataFrame, weather: DataFrame, grid: g.GridSpec,
                      opts: PredictionOptions) -> PredictionPlan:
    daily = feat.daily_features(gridded, grid)
    if opts.checkpoint_daily:
        ensure_checkpoint_dir(daily.sparkSession)
        daily = daily.checkpoint()
    neighbors = feat.burning_neighbors(daily, grid)
    # Every clean row has a date and a cell, so the daily table holds every observed date;
    # taking dates from it reuses its shuffle instead of cleaning the detections again.
    dates = feat.calendar_target_dates(daily) if opts.horizon == "calendar" else feat.target_dates(daily)
    preds = predict(daily, neighbors, dates, weather, grid, opts.model, opts.include_unburned)
    return PredictionPlan(grid, clean, gridded, daily, neighbors, dates, preds)


def prepare_clean(raw: DataFrame, opts: PredictionOptions, whole: bool = False) -> tuple[DataFrame, g.GridSpec]:
    """Clean (failing when nothing survives), window, and fit or apply the grid.

    Unless ``whole`` detections are asked for, the columns that features need are cleaned once and
    checkpointed, as the grid and the features both read them.
    """
    if whole:
        clean, locations = clean_detections(raw, opts.box), surviving_corners(raw, opts.box)
    else:
        ensure_checkpoint_dir(raw.sparkSession)
        clean = locations = fire_measures(raw, opts.box).checkpoint()
    if opts.grid is not None:
        # Fitting a grid fails by itself when nothing survives; a fixed grid needs the check.
        require_rows(locations)
    if opts.window_days:
        clean = latest_window(clean, opts.window_days, locations)
        locations = latest_window(locations, opts.window_days, locations)
    grid = opts.grid or g.GridSpec.fit(locations, opts.cell_size, opts.n_regions)
    return clean, grid


def build_prediction(raw: DataFrame, weather: DataFrame,
                     opts: PredictionOptions = PredictionOptions()) -> PredictionPlan:
    """The prediction plan over raw detections and daily weather; its detections have the columns of features."""
    clean, grid = prepare_clean(raw, opts)
    return plan_from_gridded(clean, g.assign_cells(clean, grid), weather, grid, opts)


@dataclass
class PredictionJobResult:
    plan: PredictionPlan
    out_dir: str
    counts: dict[str, int]

    @property
    def predictions(self) -> DataFrame:
        return self.plan.predictions


def stage_topology(spark: SparkSession, grid: g.GridSpec, stage_dir: str) -> None:
    """Overwrite the region, boundary, halo and edge tables of ``grid`` as Parquet."""
    stage_parquet(g.assign_regions(spark, grid), f"{stage_dir}/regions")
    stage_parquet(g.boundary_cells(spark, grid), f"{stage_dir}/boundary")
    stage_parquet(g.halo_cells(spark, grid), f"{stage_dir}/halo")
    stage_parquet(g.neighbor_edges(spark, grid), f"{stage_dir}/edges")


def run_prediction_job(spark: SparkSession, raw: DataFrame, weather_path: str | None, out_dir: str,
                       opts: PredictionOptions = PredictionOptions(), stage: bool = True) -> PredictionJobResult:
    """Run the prediction with its staging and outputs under ``out_dir``.

    Writes ``predictions/`` and ``daily_features/`` as CSV with a header and, when
    ``stage`` is set, ``staged/detections`` (Parquet partitioned by region_id) and
    the topology tables. Row counts are observed while the data is written.
    """
    clean, grid = prepare_clean(raw, opts, whole=stage)
    gridded = g.assign_cells(clean, grid)
    counts: dict[str, int] = {}
    if stage:
        seen = Observation("detections")
        stage_parquet(gridded.observe(seen, F.count(F.lit(1)).alias("rows")),
                      f"{out_dir}/staged/detections", ["region_id"])
        counts["detections"] = seen.get["rows"]
        stage_topology(spark, grid, f"{out_dir}/staged")
        gridded = spark.read.parquet(f"{out_dir}/staged/detections")
    weather = read_weather_daily(spark, weather_path)
    plan = plan_from_gridded(clean, gridded, weather, grid, opts)
    for name, df in (("predictions", plan.predictions), ("daily_features", plan.daily)):
        obs = Observation(name)
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}")
        counts[name] = obs.get["rows"]
    log.info("prediction run %s: row counts %s", out_dir, counts)
    return PredictionJobResult(plan, out_dir, counts)
