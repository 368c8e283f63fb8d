"""Named jobs over a warehouse folder of landed tables.

Every function takes a SparkSession and ``root``, the folder holding the landed
Parquet tables (``fire_detections``, ``detection_files``, ``forecast_responses``,
``weather_daily``, ``state_severity``), and returns the job's result as a
DataFrame. Jobs that write outputs (staged tables, CSV, GeoJSON) put them under the
session's ``spark.checkpoint.dir``, in one folder for each job and root that a rerun
replaces; what reads the exported map uses the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrogrid.functions.text import strip_ws, with_parsed_doubles
from pyrogrid.functions.time import with_acq_time_norm
from pyrogrid.functions.wind import wind_direction_deg, wind_speed_mph
from pyrogrid.operators import backtest, clusters, confirmation, detections as det, features as feat, grid as g
from pyrogrid.operators import incidents, reports as rep, risk, sketches, spread, weather as wx
from pyrogrid.plans import detection_history, learn, map_export, prediction, publish, weather_job
from pyrogrid.session import ensure_checkpoint_dir, output_dir, read_table, table_exists
from pyrogrid.sources import detection_files as files, forecasts as fc
from pyrogrid.sources.keyed_table import KeyedTable
from pyrogrid.sources.sinks import stage_parquet
from pyrogrid.sources.stored import input_state, is_stored, mark_stored, read_predictions
from pyrogrid.sources.state_severity import scan_state_severity as _scan_states
from pyrogrid.sources.weather import read_weather_daily


# ---------------------------------------------------------------- shared inputs

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fire_detections")


def _weather_path(root: str) -> str:
    return f"{root.rstrip('/')}/weather_daily.parquet"


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return det.clean_detections(_raw(spark, root))


def _fitted(spark: SparkSession, root: str) -> tuple[DataFrame, g.GridSpec]:
    raw = _raw(spark, root)
    return det.clean_detections(raw), g.GridSpec.fit(det.surviving_corners(raw))


def _gridded(spark: SparkSession, root: str) -> tuple[DataFrame, g.GridSpec]:
    clean, grid = _fitted(spark, root)
    return g.assign_cells(clean, grid), grid


def _gridded_measures(spark: SparkSession, root: str) -> tuple[DataFrame, g.GridSpec]:
    """Like ``_gridded``, with the columns of daily features alone, for which raw detections are cleaned once."""
    ensure_checkpoint_dir(spark)
    measures = det.fire_measures(_raw(spark, root)).checkpoint()
    grid = g.GridSpec.fit(measures)
    return g.assign_cells(measures, grid), grid


def _daily(spark: SparkSession, root: str) -> tuple[DataFrame, g.GridSpec]:
    gridded, grid = _gridded_measures(spark, root)
    return feat.daily_features(gridded, grid), grid


def _plan(spark: SparkSession, root: str, **opts) -> prediction.PredictionPlan:
    weather = read_weather_daily(spark, _weather_path(root))
    return prediction.build_prediction(_raw(spark, root), weather, prediction.PredictionOptions(**opts))


# ---------------------------------------------------------------- cleaning and audits

def clean_detections(spark: SparkSession, root: str) -> DataFrame:
    """Typed, time-stamped detections inside the study box; fails when none survive."""
    raw = _raw(spark, root)
    det.require_rows(det.surviving_locations(raw))
    return det.clean_detections(raw)


def acq_time_forms(spark: SparkSession, root: str) -> DataFrame:
    """Every raw acquisition-time spelling with its normalised HH:MM and row count."""
    return det.acq_time_forms(_raw(spark, root))


def detection_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows in, rows kept, and why the others are dropped."""
    return det.detection_quality_report(_raw(spark, root))


def duplicate_detections(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: re-delivered and byte-identical detections before deduplication."""
    return det.duplicate_detections(_raw(spark, root))


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and date: landing delay, exact extremes and approximate median and p95."""
    return det.landing_latency(_clean(spark, root))


# ---------------------------------------------------------------- grid and topology

def grid_extent(spark: SparkSession, root: str) -> DataFrame:
    """Padded bounding box and dimensions of the grid over all clean detections."""
    locations = det.surviving_locations(_raw(spark, root))
    g.GridSpec.fit(locations)
    return g.grid_extent(locations)


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the detection grid with its bounds."""
    _, grid = _fitted(spark, root)
    return g.grid_cells(spark, grid)


def grid_spec(spark: SparkSession, root: str) -> DataFrame:
    """Origin, cell size and dimensions recovered from the stored grid table."""
    _, grid = _fitted(spark, root)
    cells = g.grid_cells(spark, grid)
    g.grid_spec(cells)
    return g.grid_spec_table(cells).drop("n_widths", "n_heights")


def assign_cells(spark: SparkSession, root: str) -> DataFrame:
    """Clean detections tagged with their cell and region."""
    gridded, _ = _gridded(spark, root)
    return gridded


def assign_regions(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells split west to east into three regions, with centres and ranks."""
    _, grid = _fitted(spark, root)
    return g.assign_regions(spark, grid)


def neighbor_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed adjacency of cells sharing a side or a corner."""
    _, grid = _fitted(spark, root)
    return g.neighbor_edges(spark, grid)


def boundary_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells with neighbours in another region."""
    _, grid = _fitted(spark, root)
    return g.boundary_cells(spark, grid)


def halo_cells(spark: SparkSession, root: str) -> DataFrame:
    """Foreign cells each region sees beyond its border, with the own cell they touch."""
    _, grid = _fitted(spark, root)
    return g.halo_cells(spark, grid)


def cell_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Cell centroids taken in Web Mercator."""
    _, grid = _fitted(spark, root)
    return g.cell_centroids(spark, grid)


def cell_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Closed polygon ring of every cell."""
    _, grid = _fitted(spark, root)
    return g.cell_polygons(spark, grid)


# ---------------------------------------------------------------- features

def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Per date and cell: the fire features the risk score uses."""
    daily, _ = _daily(spark, root)
    return daily


def burning_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Per date and cell: how many of the eight surrounding cells burn."""
    daily, grid = _daily(spark, root)
    return feat.burning_neighbors(daily, grid)


def two_hop_burning_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Per date and cell: burning cells in the ring two cells away."""
    daily, grid = _daily(spark, root)
    return feat.two_hop_burning_neighbors(daily, grid)


def target_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each observed date and the next observed date."""
    return feat.target_dates(_clean(spark, root))


def active_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells holding any detection, with their region."""
    gridded, _ = _gridded_measures(spark, root)
    return feat.active_cells(gridded)


def representative_points(spark: SparkSession, root: str) -> DataFrame:
    """One forecast point per active region: its lowest active cell's centroid."""
    gridded, grid = _gridded_measures(spark, root)
    return feat.representative_points(feat.active_cells(gridded), grid)


def _boundary_activity(spark: SparkSession, root: str):
    daily, grid = _daily(spark, root)
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint()  # read by three branches of the border exchange
    return daily, grid, feat.boundary_activity(daily, g.boundary_cells(spark, grid))


def boundary_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity of border cells that neighbouring regions need."""
    return _boundary_activity(spark, root)[2]


def _halo_activity(spark: SparkSession, root: str):
    daily, grid, ba = _boundary_activity(spark, root)
    return daily, grid, feat.halo_activity(ba, g.halo_cells(spark, grid))


def halo_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active border cells of neighbouring regions, per viewing region."""
    return _halo_activity(spark, root)[2]


def _visible(spark: SparkSession, root: str):
    daily, grid, ha = _halo_activity(spark, root)
    return grid, feat.visible_activity(daily, ha)


def visible_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every active cell each region can see per date: own plus halo."""
    return _visible(spark, root)[1]


def neighbor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each cell paired with its visible active neighbours per viewing region."""
    grid, visible = _visible(spark, root)
    return feat.neighbor_activity(visible, grid)


def regional_neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Burning neighbours as each region counts them from its own view."""
    grid, visible = _visible(spark, root)
    return feat.regional_neighbor_counts(feat.neighbor_activity(visible, grid))


def fire_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of burning cells per date."""
    daily, grid = _daily(spark, root)
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint()  # read by every round of label propagation
    return clusters.fire_clusters(daily, grid)


def cluster_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date: number of fire clusters, burning cells, largest clusters and lone cells."""
    return clusters.cluster_daily_summary(fire_clusters(spark, root))


def fire_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Every fire of the season, followed across cells and days: span, extent, power and peak."""
    daily, grid = _daily(spark, root)
    ensure_checkpoint_dir(spark)
    return incidents.fire_incidents(daily.checkpoint(), grid)


def cell_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Per cell that ever burned: its longest run of consecutive burning days."""
    daily, _ = _daily(spark, root)
    return feat.cell_persistence(daily)


def cell_activity_history(spark: SparkSession, root: str) -> DataFrame:
    """Season fire history of every cell that ever burned."""
    daily, _ = _daily(spark, root)
    return feat.cell_activity_history(daily)


def region_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date and region: detections, burning cells, fire power and brightness."""
    gridded, _ = _gridded_measures(spark, root)
    return feat.region_daily_summary(gridded)


def approx_active_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per date: estimated number of distinct burning cells."""
    gridded, _ = _gridded_measures(spark, root)
    return sketches.approx_active_cells(gridded)


def frp_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per region and date: approximate quantiles of fire radiative power."""
    gridded, _ = _gridded_measures(spark, root)
    return sketches.frp_quantiles(gridded)


def heavy_hitter_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding at least 1% of all detections."""
    gridded, _ = _gridded_measures(spark, root)
    return sketches.heavy_hitter_cells(gridded)


# ---------------------------------------------------------------- prediction

def _prediction_inputs(spark: SparkSession, root: str) -> str:
    return input_state(spark, f"{root.rstrip('/')}/fire_detections.parquet", _weather_path(root))


def predict_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Next-observed-day risk of every burning cell, with staging and CSV outputs."""
    out, state = output_dir(spark, "predict_next_day", root), _prediction_inputs(spark, root)
    mark_stored(spark, out, None)
    job = prediction.run_prediction_job(spark, _raw(spark, root), _weather_path(root), out)
    mark_stored(spark, out, state)
    return job.predictions


def _stored_run(spark: SparkSession, root: str) -> str:
    """Folder of the stored predictions; they are only made where there are none of the present inputs."""
    out = output_dir(spark, "predict_next_day", root)
    if not is_stored(spark, out, _prediction_inputs(spark, root)):
        predict_next_day(spark, root)
    return out


def risk_warning_changes(spark: SparkSession, root: str) -> DataFrame:
    """From stored predictions: cells whose fire warning begins or ends on each date."""
    return risk.warning_changes(read_predictions(spark, f"{_stored_run(spark, root)}/predictions"))


def predict_next_day_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Next-day prediction on detections read from landed files."""
    raw = files.scan_detection_files(read_table(spark, root, "detection_files"))
    job = prediction.run_prediction_job(spark, raw, _weather_path(root),
                                        output_dir(spark, "predict_next_day_from_files", root), stage=False)
    return job.predictions


def realtime_window_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Prediction over the latest three days of detections, replacing earlier output."""
    opts = prediction.PredictionOptions(window_days=3)
    job = prediction.run_prediction_job(spark, _raw(spark, root), _weather_path(root),
                                        output_dir(spark, "realtime_window_refresh", root), opts, stage=False)
    return job.predictions


def calendar_horizon_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Prediction for the next calendar day instead of the next observed date."""
    return _plan(spark, root, horizon="calendar").predictions


def unburned_cell_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Prediction that also scores unburned cells bordering burning ones."""
    return _plan(spark, root, include_unburned=True).predictions


def weather_risk(spark: SparkSession, root: str) -> DataFrame:
    """The weather part of each prediction's score."""
    return risk.weather_risk(_plan(spark, root).predictions)


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return risk.actual_fire_next_day(plan.predictions, plan.daily)


def actual_fire_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Predictions labelled with whether the cell burned on the target date."""
    return _labelled(spark, root)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per date: precision and recall of next-day predictions."""
    return risk.prediction_accuracy(_labelled(spark, root))


def warning_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """What every possible warning threshold would have caught and missed over the season."""
    return risk.warning_threshold_curve(_labelled(spark, root))


def live_run_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each day's prediction run with what had landed by then, against hindsight and the fires that followed."""
    gridded = g.assign_cells(_clean(spark, root), g.NATIONAL_GRID)
    return backtest.replay_daily_runs(gridded, read_weather_daily(spark, _weather_path(root)), g.NATIONAL_GRID)


def fire_spread_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Cells that may burn on each of the seven days after the latest detections, as fires spread and weather changes."""
    daily, grid = _daily(spark, root)
    return spread.fire_spread_outlook(daily, complete_daily_weather(spark, root), grid)


def region_risk_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per date and region: cells scored, predicted fires, mean and top score."""
    return risk.region_risk_rollup(_plan(spark, root).predictions)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per target date and region: landed weather rows a prediction would join."""
    dates = feat.target_dates(_clean(spark, root))
    return wx.weather_coverage(dates, read_weather_daily(spark, _weather_path(root)))


def learn_risk_weights(spark: SparkSession, root: str) -> DataFrame:
    """Risk weights and threshold fitted to observed next-day fire, with held-out quality."""
    plan = _plan(spark, root)
    feats = risk.assemble_features(plan.daily, plan.neighbors, plan.dates, plan.grid)
    feats = risk.fill_weather(risk.join_weather(feats, read_weather_daily(spark, _weather_path(root))))
    _, table = learn.fit_risk_weights(learn.training_rows(feats, plan.daily))
    return table


# ---------------------------------------------------------------- map export and dashboard

def prediction_map(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions as cell polygons, exported as GeoJSON features and clean CSV."""
    out, state = output_dir(spark, "prediction_map", root), _prediction_inputs(spark, root)
    features = publish.stored_map_features(spark, _stored_run(spark, root))
    mark_stored(spark, out, None)
    map_export.export_map(features, out)
    mark_stored(spark, out, state)
    return features


def _exported_map(spark: SparkSession, root: str) -> str:
    """Folder of the stored map export; it is only made where there is none of the present inputs."""
    out = output_dir(spark, "prediction_map", root)
    if not is_stored(spark, out, _prediction_inputs(spark, root)):
        prediction_map(spark, root)
    return out


def publish_risk_map(spark: SparkSession, root: str) -> DataFrame:
    """Weather from all forecasts, predictions with it and their map, each stored and read by the next."""
    return publish.publish_risk_map(spark, _raw(spark, root), daily_weather_history(spark, root), output_dir(spark, "publish_risk_map", root))


def scan_prediction_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Exported map features read back as a flat prediction table."""
    return map_export.scan_prediction_geojson(spark, f"{_exported_map(spark, root)}/features")


def filter_min_score(spark: SparkSession, root: str) -> DataFrame:
    """Shown predictions at or above the minimum-score control (default: all)."""
    return rep.filter_min_score(scan_prediction_geojson(spark, root))


def cell_map_layer(spark: SparkSession, root: str) -> DataFrame:
    """Value each shown cell displays on the grid map (score layer)."""
    return rep.cell_map_layer(filter_min_score(spark, root))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the shown predictions."""
    return rep.prediction_summary(filter_min_score(spark, root))


def score_range(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest score of the exported predictions."""
    return rep.score_range(scan_prediction_geojson(spark, root))


def top_cells(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen highest-scoring shown predictions."""
    return rep.top_cells(filter_min_score(spark, root))


def _states(spark: SparkSession, root: str) -> DataFrame:
    return _scan_states(read_table(spark, root, "state_severity"))


def scan_state_severity(spark: SparkSession, root: str) -> DataFrame:
    """State severity sheet with an ordered class."""
    return _states(spark, root)


def filter_severity(spark: SparkSession, root: str) -> DataFrame:
    """States in the chosen severity classes (default all four)."""
    return rep.filter_severity(_states(spark, root))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the chosen states."""
    return rep.state_summary(filter_severity(spark, root))


def severity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Chosen states per severity class, every class listed."""
    return rep.severity_mix(spark, filter_severity(spark, root))


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten most severe chosen states."""
    return rep.top_states(filter_severity(spark, root))


def state_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The top state's four risk drivers as (factor, value)."""
    return rep.state_drivers(filter_severity(spark, root))


def state_map_layer(spark: SparkSession, root: str) -> DataFrame:
    """Value each chosen state shows on the national map (severity score layer)."""
    return rep.state_map_layer(filter_severity(spark, root))


# ---------------------------------------------------------------- files

def scan_detection_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed detection files read into one raw table aligned by column name."""
    return files.scan_detection_files(read_table(spark, root, "detection_files"))


def validate_detection_files(spark: SparkSession, root: str) -> DataFrame:
    """Header and size check of every landed file."""
    return files.validate_detection_files(read_table(spark, root, "detection_files"))


# ---------------------------------------------------------------- forecasts and weather

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_responses")


def scan_point_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Forecast address and grid point of each successful point lookup."""
    return fc.point_metadata(_responses(spark, root))


def scan_forecast_periods(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per hourly period of each good forecast."""
    return fc.forecast_periods(_responses(spark, root))


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error rows of failed forecast fetches (uncovered points skipped)."""
    return fc.forecast_errors(_responses(spark, root))


def hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly weather of every good forecast period."""
    return wx.hourly_weather(fc.forecast_periods(_responses(spark, root)))


def wind_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Wind texts giving no speed or no bearing, with their period counts."""
    return wx.wind_parse_failures(fc.forecast_periods(_responses(spark, root)))


def _with_fetch_time(responses: DataFrame) -> DataFrame:
    """Typed hourly forecasts of ``responses`` with the time of their fetch."""
    hourly = wx.hourly_weather(fc.forecast_periods(responses))
    return hourly.join(fc.fetches(responses).select("response_id", "fetched_at"), "response_id")


HOURLY_HISTORY_COLUMNS = ["region_id", "timestamp", "date", "temperature", "wind_speed_mph",
                          "wind_dir_deg", "fetched_at", "response_id"]


def forecast_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far older forecasts stray from the newest one of the same hour, by days of lead time."""
    return wx.forecast_drift(_with_fetch_time(_responses(spark, root)))


def merge_forecast_history(spark: SparkSession, responses: DataFrame, table_path: str) -> None:
    """Merge new fetches into the hourly history: per (region, hour) the newest fetch wins."""
    table = KeyedTable(spark, table_path, ["region_id", "timestamp"],
                       ["fetched_at", "response_id", "period_index"], ["date"])
    table.merge_new(responses.withColumn("fetch", F.col("response_id")), "fetch",
                    lambda new: _with_fetch_time(new).select(*HOURLY_HISTORY_COLUMNS, "period_index"))


def forecast_period_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One hourly history per region: a newer fetch replaces older forecasts of an hour.

    The history stays from run to run, and each run merges the fetches that came since.
    """
    path = f"{output_dir(spark, 'forecast_period_upsert', root)}/hourly_history"
    merge_forecast_history(spark, _responses(spark, root), path)
    return spark.read.parquet(path).select(*HOURLY_HISTORY_COLUMNS)


def daily_weather_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per region and local day from the merged hourly history."""
    return wx.daily_weather(forecast_period_upsert(spark, root))


def complete_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """One row of weather per region and date: landed values first, forecasts where these are missing."""
    return wx.complete_daily_weather(read_weather_daily(spark, _weather_path(root)), daily_weather_history(spark, root))


def regional_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather of each fire-active region from its latest good forecast."""
    # Active regions need only where surviving detections lie, not every cleaned column.
    locations = det.surviving_locations(_raw(spark, root))
    active = g.assign_cells(locations, g.GridSpec.fit(locations))
    tables, _, _ = weather_job.run_weather_job(spark, active, _responses(spark, root),
                                               output_dir(spark, "regional_weather", root))
    return tables.daily


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the main tables a run produces."""
    plan = _plan(spark, root)
    responses = _responses(spark, root)
    weather = weather_job.regional_weather(plan.gridded, responses)
    return rep.run_counts(spark, {
        "detections": plan.clean, "daily_features": plan.daily, "predictions": plan.predictions,
        "weather": weather.daily, "forecast_errors": weather.errors})


# ---------------------------------------------------------------- merged detections

UPSERT_KEY = ["source_api", "latitude", "longitude", "timestamp"]


def merge_detections(spark: SparkSession, raw: DataFrame, table_path: str) -> None:
    """Merge new landing days (UTC) of raw detections into the clean table keyed by detection.

    The latest landing wins; ties go to the row whose raw text sorts last. They only arise within a
    landing day, so the raw text is not stored.
    """
    text_cols = [c for c in raw.columns if c != "landed_at"]
    raw_record = F.struct(*[F.col(c).cast("string") for c in text_cols])
    table = KeyedTable(spark, table_path, UPSERT_KEY, ["landed_at"], ["date"], ties=("raw_record",))
    landing_day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
    table.merge_new(raw.withColumn("landing_day", landing_day), "landing_day",
                    lambda new: det.clean_detections(new.withColumn("raw_record", raw_record)))


def read_merged_detections(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path).select(*columns)


def detection_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Clean detections merged by key, later deliveries replacing earlier ones.

    The table stays from run to run, and each run merges the landing days that came or grew since,
    touching only the dates that these carry.
    """
    raw = _raw(spark, root)
    path = f"{output_dir(spark, 'detection_upsert', root)}/detections"
    merge_detections(spark, raw, path)
    clean = det.clean_detections(raw)
    return read_merged_detections(spark, path, clean.columns) if table_exists(spark, path) else clean.limit(0)


def confirmed_detections(spark: SparkSession, root: str) -> DataFrame:
    """Every merged detection with the number of other feeds that saw fire within a kilometre that day."""
    return confirmation.confirmed_detections(detection_upsert(spark, root))


def combined_detection_history(spark: SparkSession, root: str) -> DataFrame:
    """Merged feed detections and those of landed files in one stored table, each detection once."""
    return detection_history.combine_detections(
        detection_upsert(spark, root), read_table(spark, root, "detection_files"), UPSERT_KEY,
        f"{output_dir(spark, 'combined_detection_history', root)}/detections")


# ---------------------------------------------------------------- single operators as jobs
# Each step of the larger jobs, runnable on its own over the whole landed tables.

def scan_detections(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed detections as landed, tagged with their feed (source_api)."""
    return _raw(spark, root)


def scan_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Landed daily weather read with the declared schema (empty when the path is missing)."""
    return read_weather_daily(spark, _weather_path(root))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw detections with trimmed, lower-cased column names and the required ones checked."""
    return det.normalize_columns(_raw(spark, root))


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Raw detections with every measure read as a finite double (junk becomes NULL)."""
    return with_parsed_doubles(det.normalize_columns(_raw(spark, root)), det.NUMERIC_COLUMNS)


def normalize_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Raw detections with confidence trimmed and lower-cased ('nan' for NULL)."""
    raw = det.normalize_columns(_raw(spark, root))
    return raw.withColumn("confidence", F.coalesce(F.lower(strip_ws("confidence")), F.lit("nan")))


def detection_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every raw detection typed, with its normalised time, naive timestamp and date."""
    typed = det.typed_detections(_raw(spark, root))
    return typed.withColumn("date", F.to_date("timestamp"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Typed detections that have a latitude, a longitude and a valid timestamp (any location)."""
    return det.clean_detections(_raw(spark, root), box=None)


def filter_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Complete detections inside the default study box (inclusive on every side)."""
    return det.clean_detections(_raw(spark, root))


def default_measures(spark: SparkSession, root: str) -> DataFrame:
    """Clean detections, with missing fire power and brightness as 0.0."""
    return det.clean_detections(_raw(spark, root))


def confidence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Clean detections with 0/1 high and nominal-or-high confidence flags."""
    return det.confidence_flags(det.clean_detections(_raw(spark, root)))


def tag_regions(spark: SparkSession, root: str) -> DataFrame:
    """Clean detections tagged with their cell and region."""
    return assign_cells(spark, root)


def _features_with_weather(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    feats = risk.assemble_features(plan.daily, plan.neighbors, plan.dates, plan.grid)
    return risk.fill_weather(risk.join_weather(feats, read_weather_daily(spark, _weather_path(root))))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Burning cells' daily features with neighbour counts and target dates (before weather)."""
    plan = _plan(spark, root)
    return risk.assemble_features(plan.daily, plan.neighbors, plan.dates, plan.grid)


def join_weather(spark: SparkSession, root: str) -> DataFrame:
    """Assembled features joined to daily weather on region and target date; missing weather is NULL."""
    return risk.join_weather(assemble_features(spark, root), read_weather_daily(spark, _weather_path(root)))


def fill_features(spark: SparkSession, root: str) -> DataFrame:
    """Assembled features with missing neighbour counts and weather as zero."""
    return _features_with_weather(spark, root)


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Filled features with the nine-term risk score."""
    return _features_with_weather(spark, root).withColumn("score", risk.RiskModel().score())


def ignition_label(spark: SparkSession, root: str) -> DataFrame:
    """Scored features with the 0/1 next-day fire label (score at or above 15)."""
    model = risk.RiskModel()
    scored = _features_with_weather(spark, root).withColumn("score", model.score())
    return scored.withColumn("predicted_fire_next_day", model.label(F.col("score")))


def prediction_output(spark: SparkSession, root: str) -> DataFrame:
    """The 17 prediction columns of the labelled features."""
    return risk.score_predictions(_features_with_weather(spark, root))


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per region and local day from every good forecast's periods."""
    return wx.daily_weather(hourly_weather(spark, root))


def forecast_local_day(spark: SparkSession, root: str) -> DataFrame:
    """Forecast periods with their instant and local day; unparseable start times dropped."""
    return hourly_weather(spark, root)


def wind_speed(spark: SparkSession, root: str) -> DataFrame:
    """Forecast periods with wind speed in mph parsed from the text."""
    return scan_forecast_periods(spark, root).withColumn("wind_speed_mph", wind_speed_mph("wind_speed"))


def wind_direction(spark: SparkSession, root: str) -> DataFrame:
    """Forecast periods with the wind bearing in degrees parsed from the compass point."""
    return scan_forecast_periods(spark, root).withColumn("wind_dir_deg", wind_direction_deg("wind_direction"))


def normalize_acq_time(spark: SparkSession, root: str) -> DataFrame:
    """Raw detections with the acquisition time normalised to HH:MM."""
    return with_acq_time_norm(det.normalize_columns(_raw(spark, root)))


def parquet_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Gridded detections staged as Parquet partitioned by region, read back."""
    gridded, _ = _gridded(spark, root)
    path = f"{output_dir(spark, 'parquet_partitioned', root)}/detections"
    stage_parquet(gridded, path, ["region_id"])
    return spark.read.parquet(path)


def parquet_topology(spark: SparkSession, root: str) -> DataFrame:
    """Region, boundary, halo and edge tables staged as Parquet; (table, rows) read back."""
    _, grid = _fitted(spark, root)
    out = output_dir(spark, "parquet_topology", root)
    prediction.stage_topology(spark, grid, out)
    return rep.run_counts(spark, {t: spark.read.parquet(f"{out}/{t}") for t in ("regions", "boundary", "halo", "edges")})


def csv_results(spark: SparkSession, root: str) -> DataFrame:
    """Predictions and daily features written as CSV; the prediction CSV read back as text."""
    job = prediction.run_prediction_job(spark, _raw(spark, root), _weather_path(root),
                                        output_dir(spark, "csv_results", root), stage=False)
    return spark.read.option("header", True).csv(f"{job.out_dir}/predictions")


def csv_weather(spark: SparkSession, root: str) -> DataFrame:
    """Regional daily weather written as CSV (kept when empty), read back with its schema."""
    out = output_dir(spark, "regional_weather", root)
    locations = det.surviving_locations(_raw(spark, root))
    active = g.assign_cells(locations, g.GridSpec.fit(locations))
    weather_job.run_weather_job(spark, active, _responses(spark, root), out)
    return read_weather_daily(spark, f"{out}/weather_daily")


def export_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Map features written as one GeoJSON Feature per line; the lines read back."""
    return spark.read.text(f"{_exported_map(spark, root)}/features")


def export_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """The clean CSV copy of the map properties, read back as text."""
    return spark.read.option("header", True).csv(f"{_exported_map(spark, root)}/predictions_clean")


def scan_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Exported map features read back as a flat prediction table."""
    return scan_prediction_geojson(spark, root)


def map_layer(spark: SparkSession, root: str) -> DataFrame:
    """Values the grid map shows for the default (score) layer."""
    return cell_map_layer(spark, root)
