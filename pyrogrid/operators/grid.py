"""Regular latitude/longitude grid: extent, cells, point binning, regions, adjacency.

The grid is a value object (``GridSpec``), not a table: every cell property is a
closed-form expression of ``cell_id``, so binning a point, finding its region or
its neighbours needs arithmetic instead of a spatial join. Cell tables are
generated on demand with ``spark.range`` and grow with the grid, never with the
detections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrogrid.functions.geo import mercator_centroid_lat, polygon_geometry
from pyrogrid.operators.detections import NoDetectionsError

DEFAULT_CELL_SIZE = 0.25
DEFAULT_REGIONS = 3

# Offsets (column, row) of the eight cells sharing a side or a corner.
EIGHT_NEIGHBOURS = [(dc, dr) for dc in (-1, 0, 1) for dr in (-1, 0, 1) if (dc, dr) != (0, 0)]
# Offsets of the 16 cells in the ring two cells away (Chebyshev distance exactly 2).
TWO_CELL_RING = [(dc, dr) for dc in range(-2, 3) for dr in range(-2, 3) if max(abs(dc), abs(dr)) == 2]


@dataclass(frozen=True)
class GridSpec:
    """Origin, cell size and dimensions of a grid, plus how many regions split it.

    Cells are numbered column by column from the south-west corner:
    ``cell_id = column * n_rows + row``. Regions cut the id range west to east into
    ``n_regions`` near-equal runs.
    """

    min_lon: float
    min_lat: float
    cell_width: float
    cell_height: float
    n_cols: int
    n_rows: int
    n_regions: int = DEFAULT_REGIONS

    @property
    def n_cells(self) -> int:
        return self.n_cols * self.n_rows

    @property
    def max_lon(self) -> float:
        return self.min_lon + self.n_cols * self.cell_width

    @property
    def max_lat(self) -> float:
        return self.min_lat + self.n_rows * self.cell_height

    # -- cell id arithmetic -------------------------------------------------
    def column_of(self, lon: Column) -> Column:
        raw = F.floor((lon - F.lit(self.min_lon)) / F.lit(self.cell_width))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.n_cols - 1))

    def row_of(self, lat: Column) -> Column:
        raw = F.floor((lat - F.lit(self.min_lat)) / F.lit(self.cell_height))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.n_rows - 1))

    def cell_of(self, lon: Column, lat: Column) -> Column:
        """Cell holding the point; edges go east/north, points off the grid are clamped."""
        return (self.column_of(lon) * F.lit(self.n_rows) + self.row_of(lat)).cast("bigint")

    def region_of(self, cell_id: Column) -> Column:
        """Region 1..k of a cell: ``cell_id * k div n + 1`` (not ntile)."""
        scaled = cell_id.cast("bigint") * F.lit(self.n_regions)
        return ((scaled - scaled % F.lit(self.n_cells)) / F.lit(self.n_cells) + 1).cast("int")

    def col_index(self, cell_id: Column) -> Column:
        return ((cell_id - cell_id % F.lit(self.n_rows)) / F.lit(self.n_rows)).cast("bigint")

    def row_index(self, cell_id: Column) -> Column:
        return (cell_id % F.lit(self.n_rows)).cast("bigint")

    def bound_exprs(self, cell_id: Column) -> tuple[Column, Column, Column, Column]:
        """(min_lon, min_lat, max_lon, max_lat) of a cell, unnamed."""
        c, r = self.col_index(cell_id), self.row_index(cell_id)
        min_lon = F.lit(self.min_lon) + c * F.lit(self.cell_width)
        min_lat = F.lit(self.min_lat) + r * F.lit(self.cell_height)
        return min_lon, min_lat, min_lon + F.lit(self.cell_width), min_lat + F.lit(self.cell_height)

    def bounds(self, cell_id: Column) -> list[Column]:
        names = ("min_lon", "min_lat", "max_lon", "max_lat")
        return [e.alias(n) for e, n in zip(self.bound_exprs(cell_id), names)]

    def shifted(self, cell_id: Column, dc: Column, dr: Column) -> Column:
        """Id of the cell ``dc`` columns and ``dr`` rows away, or NULL off the grid."""
        c = self.col_index(cell_id) + dc
        r = self.row_index(cell_id) + dr
        inside = c.between(0, self.n_cols - 1) & r.between(0, self.n_rows - 1)
        return F.when(inside, c * F.lit(self.n_rows) + r)

    # -- construction -------------------------------------------------------
    @classmethod
    def from_extent(cls, row, n_regions: int = DEFAULT_REGIONS,
                    cell_size: float = DEFAULT_CELL_SIZE) -> "GridSpec":
        return cls(float(row["min_lon"]), float(row["min_lat"]), cell_size, cell_size,
                   int(row["n_cols"]), int(row["n_rows"]), n_regions)

    @classmethod
    def fit(cls, clean: DataFrame, cell_size: float = DEFAULT_CELL_SIZE,
            n_regions: int = DEFAULT_REGIONS) -> "GridSpec":
        """Grid covering all points, padded by one cell; one row reaches the driver."""
        row = grid_extent(clean, cell_size).first()
        if row is None or row["min_lon"] is None:
            raise NoDetectionsError("No detection survived cleaning; the grid has no extent")
        return cls.from_extent(row, n_regions, cell_size)


# Fixed national grid: the continental box padded by one 0.25 degree cell (238 x 106 cells).
NATIONAL_GRID = GridSpec(-125.25, 23.75, 0.25, 0.25, 238, 106, DEFAULT_REGIONS)


def grid_extent(clean: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """One row: the data's bounding box padded by one cell, and the grid dimensions."""
    s = F.lit(float(cell_size))
    box = clean.agg((F.min("longitude") - s).alias("min_lon"), (F.min("latitude") - s).alias("min_lat"),
                    (F.max("longitude") + s).alias("max_lon"), (F.max("latitude") + s).alias("max_lat"))
    return box.select("*", F.ceil((F.col("max_lon") - F.col("min_lon")) / s).cast("bigint").alias("n_cols"),
                      F.ceil((F.col("max_lat") - F.col("min_lat")) / s).cast("bigint").alias("n_rows"))


def grid_cells(spark: SparkSession, grid: GridSpec) -> DataFrame:
    """Every cell of the grid with its bounds, generated in parallel from ``range``."""
    ids = spark.range(grid.n_cells).withColumnRenamed("id", "cell_id")
    return ids.select("cell_id", *grid.bounds(F.col("cell_id")))


def grid_spec(cells: DataFrame, n_regions: int = DEFAULT_REGIONS) -> GridSpec:
    """Recover a ``GridSpec`` from a stored cell table, rejecting irregular grids.

    One aggregation collects six numbers; widths and heights must take a single
    value at 10 decimals and both dimensions must be positive.
    """
    needed = ["min_lon", "min_lat", "max_lon", "max_lat"]
    missing = [c for c in needed if c not in cells.columns]
    if missing:
        raise ValueError(f"Grid table lacks bound column(s): {', '.join(missing)}")
    row = grid_spec_table(cells).first()
    if row is None or row["n_widths"] != 1 or row["n_heights"] != 1:
        raise ValueError("Grid is irregular: cell widths or heights differ")
    if not (row["n_cols"] and row["n_rows"] and row["n_cols"] > 0 and row["n_rows"] > 0):
        raise ValueError("Grid has a non-positive dimension")
    return GridSpec(row["origin_lon"], row["origin_lat"], row["cell_width"], row["cell_height"],
                    int(row["n_cols"]), int(row["n_rows"]), n_regions)


def grid_spec_table(cells: DataFrame) -> DataFrame:
    """The aggregation behind ``grid_spec``: origin, sizes, dimensions and size counts."""
    w = F.round(F.col("max_lon") - F.col("min_lon"), 10)
    h = F.round(F.col("max_lat") - F.col("min_lat"), 10)
    agg = cells.agg(F.min("min_lon").alias("origin_lon"), F.min("min_lat").alias("origin_lat"),
                    F.max("max_lon").alias("top_lon"), F.max("max_lat").alias("top_lat"),
                    F.min(w).alias("cell_width"), F.min(h).alias("cell_height"),
                    F.count_distinct(w).alias("n_widths"), F.count_distinct(h).alias("n_heights"))
    return agg.select(
        "origin_lon", "origin_lat", "cell_width", "cell_height",
        F.round((F.col("top_lon") - F.col("origin_lon")) / F.col("cell_width")).cast("bigint").alias("n_cols"),
        F.round((F.col("top_lat") - F.col("origin_lat")) / F.col("cell_height")).cast("bigint").alias("n_rows"),
        "n_widths", "n_heights")


def assign_cells(clean: DataFrame, grid: GridSpec) -> DataFrame:
    """Tag each detection with its cell and region (narrow: no join, no shuffle)."""
    cell = grid.cell_of(F.col("longitude"), F.col("latitude"))
    return clean.withColumn("cell_id", cell).withColumn("region_id", grid.region_of(F.col("cell_id")))


def assign_regions(spark: SparkSession, grid: GridSpec) -> DataFrame:
    """Every cell with its region, bounds, centre and rank west to east.

    On a column-by-column grid the rank by (centre longitude, centre latitude,
    id) is the id itself, so no sort or window is needed.
    """
    cells = grid_cells(spark, grid)
    return cells.select(
        "cell_id", grid.region_of(F.col("cell_id")).alias("region_id"),
        "min_lon", "min_lat", "max_lon", "max_lat",
        ((F.col("min_lon") + F.col("max_lon")) / 2.0).alias("center_lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2.0).alias("center_lat"),
        F.col("cell_id").alias("partition_rank"))


def offsets_array(offsets: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(dc).alias("dc"), F.lit(dr).alias("dr")) for dc, dr in offsets])


def shift_cells(df: DataFrame, grid: GridSpec, offsets: list[tuple[int, int]],
                cell_col: str = "cell_id", out_col: str = "neighbor_cell_id") -> DataFrame:
    """Pair each row with the in-grid cells at the given offsets (a narrow explode)."""
    exploded = df.select("*", F.inline(offsets_array(offsets)))
    shifted = grid.shifted(F.col(cell_col), F.col("dc"), F.col("dr"))
    return exploded.withColumn(out_col, shifted).filter(F.col(out_col).isNotNull()).drop("dc", "dr")


def neighbor_edges(spark: SparkSession, grid: GridSpec) -> DataFrame:
    """Directed edges between cells sharing a side or a corner; both directions, no wrap."""
    cells = spark.range(grid.n_cells).withColumnRenamed("id", "cell_id")
    return shift_cells(cells, grid, EIGHT_NEIGHBOURS).select("cell_id", "neighbor_cell_id")


def _cross_region_edges(spark: SparkSession, grid: GridSpec) -> DataFrame:
    edges = neighbor_edges(spark, grid)
    return (edges.withColumn("region_id", grid.region_of(F.col("cell_id")))
                 .withColumn("neighbor_region", grid.region_of(F.col("neighbor_cell_id")))
                 .filter(F.col("region_id") != F.col("neighbor_region")))


def boundary_cells(spark: SparkSession, grid: GridSpec) -> DataFrame:
    """Cells with a neighbour in another region, how many, and those regions ('1,3')."""
    cross = _cross_region_edges(spark, grid)
    regions = F.array_sort(F.collect_set("neighbor_region"))
    return cross.groupBy("region_id", "cell_id").agg(
        F.count(F.lit(1)).alias("num_foreign_neighbors"),
        F.array_join(F.transform(regions, lambda x: x.cast("string")), ",").alias("foreign_neighbor_regions"))


def halo_cells(spark: SparkSession, grid: GridSpec) -> DataFrame:
    """One row per cross-region edge: viewing region, foreign cell, its owner, touched own cell."""
    cross = _cross_region_edges(spark, grid)
    return cross.select("region_id", F.col("neighbor_cell_id").alias("halo_cell_id"),
                        F.col("neighbor_region").alias("halo_owner_region"),
                        F.col("cell_id").alias("touches_owned_cell_id"))


def cell_centroids(spark: SparkSession, grid: GridSpec) -> DataFrame:
    """Each cell's centroid taken in Web Mercator, as latitude and longitude."""
    cells = grid_cells(spark, grid)
    return cells.select("cell_id", mercator_centroid_lat("min_lat", "max_lat").alias("centroid_lat"),
                        ((F.col("min_lon") + F.col("max_lon")) / 2.0).alias("centroid_lon"))


def with_cell_bounds(df: DataFrame, grid: GridSpec) -> DataFrame:
    """Append the four bounds of each row's cell, computed from ``cell_id``."""
    return df.select("*", *grid.bounds(F.col("cell_id")))


def cell_polygons(spark: SparkSession, grid: GridSpec) -> DataFrame:
    """Each cell with a closed GeoJSON polygon ring for map output."""
    return grid_cells(spark, grid).select("cell_id", polygon_geometry().alias("geometry"))
