"""Exact geospatial neighbour searches that remain efficient in dense regions.

Points are unit vectors in the `at` column, indexed by a grid of cubic cells. Cells are compared by
bounding box, and dense cells are subdivided before their points are joined.
Both searches only match points that have the same value in the optional `layer` column.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from placebook.algorithms.skew import join_skewed
from placebook.functions.geo import AXES, chord, chord_to_km, km_to_chord, norm
from placebook.scratch import Workspace, materialize

# Cells with more sites than this are subdivided instead of scanned.
_MAX_CELL_SITES = 128

# Subdivisions per axis. A power of two avoids rounding error, so cells nest exactly.
_CELL_SUBDIVISIONS = 4

# Sites in the same one-micrometre cell count as colocated. This also bounds the subdivision depth.
_COLOCATION_TOLERANCE = km_to_chord(1e-9)


def find_nearest_sites(
    probes: DataFrame, sites: DataFrame, radius_km: float = math.inf
) -> DataFrame:
    """Return each `probe`'s nearest `site` within the radius, if any, and its `distance_km`.

    Ties between colocated sites resolve to the smallest `site`. Uses branch and bound, one grid
    level per iteration: each probe prunes cells farther away than its nearest site so far.
    """
    with Workspace(probes.sparkSession) as workspace:
        return materialize(_find_nearest_sites(probes, sites, radius_km, workspace))


def build_proximity_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Build edges (`source`, `target`) with the same connectivity as all pairs within the radius.

    The pairs are never enumerated. Cells are small enough that all their points are within the
    radius of each other, so each `node` connects only to its cell's anchor. Two anchors connect if
    any pair of points from their cells is within the radius (Gan and Tao, SIGMOD 2015).
    """
    with Workspace(points.sparkSession) as workspace:
        return materialize(_build_proximity_edges(points, radius_km, workspace))


def _find_nearest_sites(
    probes: DataFrame, sites: DataFrame, radius_km: float, workspace: Workspace
) -> DataFrame:
    position = col("at")
    site_position = col("site_at")
    bound = col("bound")
    unique_sites = workspace.table(
        _with_default_layer(sites)
        .groupBy("layer", _grid_cell(position, _COLOCATION_TOLERANCE))
        .agg(F.min(struct("site", position.alias("site_at"))).alias("first"))
        .select("layer", "first.*")
    )
    candidates = _candidates_by_level(
        _with_default_layer(probes), unique_sites, km_to_chord(radius_km), workspace
    )
    nearest = col("best")
    return (
        reduce(DataFrame.union, candidates)
        .withColumn("chord", chord(position, site_position))
        .filter(col("chord") <= bound)
        .groupBy("probe")
        .agg(F.min(struct("chord", "site")).alias("best"))
        .select(
            "probe",
            nearest.site.alias("site"),
            chord_to_km(nearest.chord).alias("distance_km"),
        )
    )


def _build_proximity_edges(
    points: DataFrame, radius_km: float, workspace: Workspace
) -> DataFrame:
    chord_radius = km_to_chord(radius_km)
    cell_size = chord_radius / math.sqrt(3)
    position = col("at")
    indexed_points = _with_default_layer(points).withColumn(
        "cell", _grid_cell(position, cell_size)
    )
    cells = workspace.table(
        indexed_points.groupBy("layer", "cell").agg(
            F.min("node").alias("anchor"), *_bounding_box(position)
        )
    )
    intra_cell_edges = join_skewed(indexed_points, cells, ["layer", "cell"]).select(
        "node", "anchor"
    )

    # Each block holds a fixed number of cells, so the join's fan-out per cell is bounded.
    low = col("low")
    high = col("high")
    other = col("other")
    blocks = cells.select(
        "layer",
        _grid_cell(col("sample"), cell_size * _CELL_SUBDIVISIONS).alias("parent"),
        struct("*").alias("other"),
    )
    samples_in_range = chord(col("sample"), other.sample) <= chord_radius
    neighbours, unresolved_count = workspace.measured(
        _explode_to_nearby_cells(
            cells, low, high, chord_radius, cell_size * _CELL_SUBDIVISIONS
        )
        .join(blocks, ["layer", "parent"])
        .filter(
            (col("cell") < other.cell)
            & (_min_box_distance(low, high, other.low, other.high) <= chord_radius)
        ),
        count_if(~samples_in_range),
    )
    edges = intra_cell_edges.union(
        neighbours.filter(samples_in_range).select("anchor", other.anchor)
    )
    if unresolved_count:
        edges = edges.union(
            _find_connected_cells(
                neighbours.filter(~samples_in_range),
                indexed_points,
                radius_km,
                workspace,
            )
        )
    return edges.toDF("source", "target")


def _candidates_by_level(
    probes: DataFrame, sites: DataFrame, reach: float, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield candidate probe-site pairs from the sparse, unpruned cells at each grid level."""
    position = col("at")
    site_position = col("site_at")
    is_dense = col("sites") > _MAX_CELL_SITES
    parent_size = 2 * reach
    indexed_sites = sites.withColumn("parent", _grid_cell(site_position, parent_size))
    indexed_sites = indexed_sites.withColumn(
        "cell", _grid_cell(site_position, parent_size / _CELL_SUBDIVISIONS)
    )
    cells = workspace.table(_summarize_cells(indexed_sites))
    active_probes = _find_initial_parent_cells(probes, cells, reach, parent_size)
    while True:
        candidate_cells, dense_count = workspace.measured(
            _cut(active_probes, cells), count_if(is_dense)
        )
        yield join_skewed(
            candidate_cells.filter(~is_dense), indexed_sites, ["layer", "cell"]
        ).select("probe", position, "bound", "site", site_position)
        if not dense_count:
            return
        active_probes = (
            candidate_cells.filter(is_dense)
            .drop("sites")
            .withColumnRenamed("cell", "parent")
        )
        parents = active_probes.select("layer", "parent").distinct()
        parent_size /= _CELL_SUBDIVISIONS
        indexed_sites = sites.withColumn(
            "parent", _grid_cell(site_position, parent_size)
        )
        indexed_sites = join_skewed(
            indexed_sites, parents, parents.columns, "left_semi"
        )
        indexed_sites = indexed_sites.withColumn(
            "cell", _grid_cell(site_position, parent_size / _CELL_SUBDIVISIONS)
        )
        cells = _summarize_cells(indexed_sites)


def _summarize_cells(sites: DataFrame) -> DataFrame:
    """Return each `cell` with its `parent`, site count (`sites`) and its sites' bounding box."""
    return sites.groupBy("layer", "parent", "cell").agg(
        count("*").alias("sites"), *_bounding_box(col("site_at"))
    )


def _find_initial_parent_cells(
    probes: DataFrame, cells: DataFrame, reach: float, parent_size: float
) -> DataFrame:
    """Compute each probe's initial distance `bound` and return a row per `parent` cell within it.

    The bound comes from the sample points in the probe's own parent cell. One is usually much
    closer than the search radius `reach`, which prunes most of the surrounding parents and cells.
    """
    position = col("at")
    samples = cells.select("layer", "parent", "sample")
    indexed_probes = probes.select(
        "probe", "layer", position, _grid_cell(position, parent_size).alias("parent")
    )
    # Rounding error can make the chord between antipodal points slightly exceed the diameter.
    max_distance = lit(reach if reach < 2 else math.inf)
    bounded_probes = (
        join_skewed(indexed_probes, samples, ["layer", "parent"], "left")
        .groupBy("probe", "layer", position)
        .agg(least(F.min(chord(position, col("sample"))), max_distance).alias("bound"))
    )
    # Add a tolerance so rounding error cannot exclude a site on a parent cell's boundary.
    search_radius = least(col("bound") + _COLOCATION_TOLERANCE, lit(reach))
    return _explode_to_nearby_cells(
        bounded_probes, position, position, search_radius, parent_size
    )


def _cut(searching: DataFrame, cells: DataFrame) -> DataFrame:
    """Narrow each probe's `parent` cells to the child `cells` that may contain its nearest site."""
    position, bound = col("at"), col("bound")
    is_within_bound = (
        _min_box_distance(position, position, col("low"), col("high")) <= bound
    )
    min_sample_distance = F.min(chord(position, col("sample"))).over(
        Window.partitionBy("probe")
    )
    return (
        join_skewed(searching, cells, ["layer", "parent"])
        .filter(is_within_bound)
        .withColumn("bound", least(bound, min_sample_distance))
        .filter(is_within_bound)
        .select("probe", "layer", position, "cell", bound, "sites")
    )


def _find_connected_cells(
    neighbours: DataFrame,
    indexed_points: DataFrame,
    radius_km: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the anchors of neighbouring cells that have a pair of points within the radius."""
    position, other = col("at"), col("other")
    cell_keys = ["layer", "cell"]
    unique_points = indexed_points.select(*cell_keys, position).distinct()
    probe_key = struct("anchor", other.anchor.alias("other"), "layer", position)
    probes = (
        join_skewed(unique_points, neighbours, cell_keys)
        .filter(
            _min_box_distance(position, position, other.low, other.high)
            <= km_to_chord(radius_km)
        )
        .withColumn("layer", struct("layer", other.cell.alias("cell")))
        .select(probe_key.alias("probe"), "layer", position)
    )
    target_cells = neighbours.select("layer", other.cell.alias("cell"))
    sites = join_skewed(indexed_points, target_cells, cell_keys, "left_semi").select(
        col("node").alias("site"), struct(*cell_keys).alias("layer"), position
    )
    return _find_nearest_sites(probes, sites, radius_km, workspace).select(
        "probe.anchor", "probe.other"
    )


def _with_default_layer(points: DataFrame) -> DataFrame:
    return points if "layer" in points.columns else points.withColumn("layer", lit(0))


def _grid_cell(position: Column, cell_size: float) -> Column:
    return struct(*(floor(position[axis] / cell_size).alias(axis) for axis in AXES))


def _explode_to_nearby_cells(
    df: DataFrame, low: Column, high: Column, reach: Column | float, cell_size: float
) -> DataFrame:
    """Explode each row into one row per grid cell (`parent`) within `reach` of its bounding box."""
    for axis in AXES:
        cell_range = sequence(
            floor((low[axis] - reach) / cell_size),
            floor((high[axis] + reach) / cell_size),
        )
        df = df.withColumn(axis, explode(cell_range))
    return df.withColumn("parent", struct(*AXES)).drop(*AXES)


def _bounding_box(position: Column) -> list[Column]:
    """Return aggregate expressions for a group's bounding box corners and one of its points."""
    return [
        struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
        F.min(position).alias("sample"),
    ]


def _min_box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return norm(
        *(
            greatest(
                other_low[axis] - high[axis], low[axis] - other_high[axis], lit(0.0)
            )
            for axis in AXES
        )
    )
