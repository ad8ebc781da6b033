"""An exact geospatial k-nearest-neighbour join that remains efficient in dense areas.

Targets are bucketed into 3D grid cells, and each origin searches its eight neighbouring cells.
Targets in sparse cells are compared with the origin directly. Dense cells are subdivided
recursively, pruning any that cannot contain one of the origin's nearest targets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, least, lit, struct, when

from dealmill.functions.geo import (
    grid_cell_id,
    neighbour_cell_ids,
    to_cartesian,
    chord_to_great_circle_km,
    euclidean_norm,
)
from dealmill.operators.groups import Groups
from dealmill.operators.ranking import top_n_per_group
from dealmill.operators.stacking import union_by_name
from dealmill.session import checkpoint, run_concurrently

DENSE_CELL_THRESHOLD = 128

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
_MIN_CELL_SIZE_KM = 1e-9
# Prevents rounding error in the distance bounds from pruning a cell that ties with the nearest.
_TOLERANCE_KM = 1e-9


def _to_cartesian(df: DataFrame) -> DataFrame:
    point = to_cartesian(col("latitude"), col("longitude"))
    return df.withColumns(dict(zip(_AXES, point))).drop("latitude", "longitude")


def _coordinate_columns(prefix: str = "") -> list[Column]:
    return [col(prefix + axis) for axis in _AXES]


def _summarise_cells(targets: DataFrame, crowded_above: int) -> DataFrame:
    """Compute each cell's target count, bounding box and density flag (``crowded``)."""
    return targets.groupBy("parent", "cube").agg(
        count("*").alias("targets"),
        (count("*") > crowded_above).alias("crowded"),
        *[expr(f"min(target_{axis}) as low_{axis}") for axis in _AXES],
        *[expr(f"max(target_{axis}) as high_{axis}") for axis in _AXES],
    )


def _prune_cells(origin_cells: DataFrame, limit: int) -> DataFrame:
    """Tighten each origin's search radius (``reach``) and prune the cells outside it.

    The radius only needs to cover one cell containing at least ``limit`` targets.
    """
    min_distance = euclidean_norm(
        [expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0)") for a in _AXES]
    )
    max_distance = euclidean_norm(
        [expr(f"greatest({a} - low_{a}, high_{a} - {a})") for a in _AXES]
    )
    radius_bound = F.min(when(col("targets") >= limit, max_distance)).over(
        Window.partitionBy(*_AXES)
    )
    return (
        origin_cells.withColumn("reach", least("reach", radius_bound))
        .filter(min_distance <= col("reach") + _TOLERANCE_KM)
        .select(*_AXES, "reach", "cube", "crowded")
    )


def _find_candidate_pairs(
    origin_points: DataFrame,
    targets: DataFrame,
    limit: int,
    radius_km: float,
    crowded_above: int,
) -> DataFrame:
    """Pair each origin with a small superset of its ``limit`` nearest targets within the radius."""
    max_rows = max(origin_points.count(), targets.count())

    def skew_join(
        left: DataFrame, right: DataFrame, key: str, salt_cols: tuple[str, ...]
    ) -> DataFrame:
        groups = Groups.measure(
            left, key, fan_out=_SPLITS_PER_AXIS**2, at_most=max_rows
        )
        return groups.join(left, right, salt_cols)

    cell_size = 2 * radius_km + _TOLERANCE_KM
    origin_cells = origin_points.withColumn("reach", lit(float(radius_km)))
    origin_cells = origin_cells.withColumn(
        "parent", explode(neighbour_cell_ids(_coordinate_columns(), cell_size))
    )
    targets = targets.withColumn(
        "parent", grid_cell_id(_coordinate_columns("target_"), cell_size)
    )
    candidate_pairs = []
    while True:
        targets = targets.withColumn(
            "cube", grid_cell_id(_coordinate_columns("target_"), cell_size)
        )
        cell_stats = checkpoint(_summarise_cells(targets, crowded_above))
        origin_cells = _prune_cells(
            skew_join(origin_cells, cell_stats, "parent", _AXES), limit
        )
        dense_cells = cell_stats.filter("crowded").select("cube")
        if cell_size < _MIN_CELL_SIZE_KM or dense_cells.isEmpty():
            candidate_pairs.append(skew_join(origin_cells, targets, "cube", _AXES))
            return union_by_name(candidate_pairs)
        origin_cells = checkpoint(origin_cells)
        flagged_targets = checkpoint(
            skew_join(
                targets, cell_stats.select("cube", "crowded"), "cube", ("target",)
            )
        )
        sparse_targets = flagged_targets.filter("not crowded").drop("crowded")
        candidate_pairs.append(
            skew_join(origin_cells.filter("not crowded"), sparse_targets, "cube", _AXES)
        )
        origin_cells, targets = (
            df.filter("crowded")
            .withColumn("parent", col("cube"))
            .drop("cube", "crowded")
            for df in (origin_cells, flagged_targets)
        )
        cell_size /= _SPLITS_PER_AXIS


def nearest_join(
    origins: DataFrame,
    targets: DataFrame,
    target_id_col: str,
    limit: int,
    radius_km: float,
    crowded_above: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Join each origin to its ``limit`` nearest targets within ``radius_km``.

    Both inputs must have ``latitude`` and ``longitude``. The result contains their other columns
    plus ``position`` and ``distance_km``. Distance ties are broken by ``target_id_col``. Origins at
    the same location share one search, and only the first ``limit`` targets per location are
    considered.
    """
    attribute_cols = [
        name for name in targets.columns if name not in ("latitude", "longitude")
    ]
    origins = _to_cartesian(origins)
    candidates = top_n_per_group(
        _to_cartesian(targets), _AXES, [target_id_col], limit
    ).select(
        *[col(axis).alias(f"target_{axis}") for axis in _AXES],
        struct(*attribute_cols).alias("target"),
    )
    origins, candidates = run_concurrently(
        origins.sparkSession,
        lambda: checkpoint(origins),
        lambda: checkpoint(candidates),
    )
    origin_points = checkpoint(origins.select(*_AXES).distinct())
    chord_length = euclidean_norm([expr(f"{axis} - target_{axis}") for axis in _AXES])
    pairs_in_range = (
        _find_candidate_pairs(
            origin_points, candidates, limit, radius_km, max(crowded_above, limit)
        )
        .select(
            *_AXES,
            "target.*",
            chord_to_great_circle_km(chord_length).alias("distance_km"),
        )
        .filter(col("distance_km") <= radius_km)
    )
    nearest = top_n_per_group(
        pairs_in_range, _AXES, ["distance_km", target_id_col], limit
    )
    return (
        Groups.measure(origins, *_AXES)
        .join(origins, nearest, origins.columns)
        .drop(*_AXES)
    )
