"""Exact k-nearest-neighbour search and density-based clustering of places, without a cross join.

A place is a row with ``city``, ``address``, ``lng`` and ``lat``. A fixed grid would compare every pair
of places in a dense cell, so the grid resolution adapts to the local density.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.sphere import (
    AXES,
    chord_length_sql,
    arc_to_chord_length,
    distance_m,
    length,
    position,
)
from rooftally.operators.components import connected_components
from rooftally.operators.joins import lookup_join
from rooftally.sources.scratch import materialize

PLACE_KEYS = ["city", "address"]
_POINT_KEYS = ["city", "lng", "lat"]

# Maximum number of points sampled per cell when comparing two cells, before both are subdivided.
POINTS_PER_CELL = 16


def find_nearest_places(places: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Return each place's ``k`` nearest neighbours in the same city within ``radius_m``.

    Distances are compared in whole metres, with ties broken by ascending address. ``places`` is read twice.
    """
    # When many addresses share coordinates, only the first k + 1 can be selected as neighbours.
    address_window = Window.partitionBy(_POINT_KEYS).orderBy("address")
    candidates = materialize(
        places.select(
            *_POINT_KEYS, "address", F.row_number().over(address_window).alias("nth")
        )
        .filter(F.col("nth") <= k + 1)
        .withColumn("at", position("lng", "lat"))
    )
    max_cell_size = radius_m + 1.0
    cell_sizes = [
        max_cell_size / 2**level
        for level in range(max(1, int(math.log2(max_cell_size))))
    ]
    grid_points = candidates.withColumn(
        "side", F.explode(F.lit(cell_sizes))
    ).withColumn("cell", _grid_cell("side"))

    cell_keys = ["city", "side", "cell"]
    distance_window = Window.partitionBy(_POINT_KEYS).orderBy(
        "distance_m", "neighbour_address"
    )
    neighbours_by_point = (
        _get_search_cells(grid_points, k, max_cell_size)
        .join(
            grid_points.selectExpr(*cell_keys, "address", "at AS there").hint("merge"),
            cell_keys,
        )
        .filter(f"{chord_length_sql('at', 'there')} <= reach")
        .select(
            *_POINT_KEYS,
            F.col("address").alias("neighbour_address"),
            distance_m("at", "there").alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
        .withColumn("nth", F.row_number().over(distance_window))
        .filter(F.col("nth") <= k + 1)
        .groupBy(_POINT_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance_m, neighbour_address))) AS nearest"
            )
        )
    )
    top_k_sql = (
        f"slice(filter(nearest, other -> other.neighbour_address != address), 1, {k:d})"
    )
    return (
        lookup_join(
            places.select(*_POINT_KEYS, "address"), neighbours_by_point, _POINT_KEYS
        )
        .selectExpr(*PLACE_KEYS, f"posexplode({top_k_sql}) AS (place, other)")
        .selectExpr(
            *PLACE_KEYS,
            "place + 1 AS neighbour_rank",
            "other.neighbour_address",
            "other.distance_m",
        )
    )


def find_nearby_communities(
    places: DataFrame, k: int = 5, radius_m: int = 2000
) -> DataFrame:
    """Return the nearest neighbours of each place in ``maps.get_current_places``, with listing count and price."""
    places = materialize(places)
    neighbours = find_nearest_places(places, k, radius_m)
    neighbour_stats = places.selectExpr(
        "city",
        "address AS neighbour_address",
        "listing_count AS neighbour_listings",
        "avg_unit_price AS neighbour_unit_price",
    )
    enriched = lookup_join(neighbours, neighbour_stats, ["city", "neighbour_address"])
    return enriched.select(
        *neighbours.columns, "neighbour_listings", "neighbour_unit_price"
    )


def cluster_neighbourhoods(
    places: DataFrame,
    radius_m: int = 500,
    min_places: int = 4,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Cluster places by density (DBSCAN; Ester, Kriegel, Sander and Xu, 1996).

    A ``core`` place has at least ``min_places`` within the radius, including itself. Core places connected
    within the radius form a cluster, named after their smallest address. A ``border`` place is assigned to
    the cluster of its nearest core place within the radius. All other places are ``noise``.
    """
    if min_places < 2:
        raise ValueError("a neighbourhood needs at least two places")
    places = materialize(places.select(*_POINT_KEYS, "address"))
    # Core places have min_places - 1 neighbours here. For other places, this holds every neighbour in range.
    neighbours = materialize(find_nearest_places(places, min_places - 1, radius_m))
    core_keys = neighbours.filter(F.col("neighbour_rank") == min_places - 1)

    # Size the cells so that all places in a cell are within the radius of each other.
    max_chord = arc_to_chord_length(radius_m + 0.5)
    cell_size = 0.999 * max_chord / math.sqrt(len(AXES))
    cores = materialize(
        places.join(core_keys, PLACE_KEYS, "semi")
        .withColumn("at", position("lng", "lat"))
        .withColumn("node", _grid_cell(f"{cell_size}D").cast("string"))
    )
    components = connected_components(
        _build_cell_edges(cores, cell_size, max_chord, points_per_cell)
    )
    cores = materialize(
        lookup_join(cores, components, ["city", "node"], "left").selectExpr(
            *PLACE_KEYS, "coalesce(component, node) AS cluster", "'core' AS role"
        )
    )

    core_clusters = cores.selectExpr("city", "address AS neighbour_address", "cluster")
    borders = (
        lookup_join(
            neighbours.join(core_keys, PLACE_KEYS, "anti"),
            core_clusters,
            ["city", "neighbour_address"],
        )
        .groupBy(PLACE_KEYS)
        .agg(
            F.min_by("cluster", "neighbour_rank").alias("cluster"),
            F.lit("border").alias("role"),
        )
    )
    members = materialize(cores.unionByName(borders))
    clusters = members.groupBy("city", "cluster").agg(
        F.expr("min(if(role = 'core', address, NULL)) AS cluster_name"),
        F.count("*").alias("cluster_size"),
    )
    return places.join(
        lookup_join(members, clusters, ["city", "cluster"]), PLACE_KEYS, "left"
    ).selectExpr(
        *PLACE_KEYS, "coalesce(role, 'noise') AS role", "cluster_name", "cluster_size"
    )


def _grid_cell(cell_size_sql: str) -> Column:
    """Return the index of the cubic grid cell that contains the position column ``at``."""
    return F.expr(
        f"struct({', '.join(f'floor(at.{axis} / {cell_size_sql}) AS {axis}' for axis in AXES)})"
    )


def _explode_cell_range(
    df: DataFrame, lower_sql: str, upper_sql: str, output_col: str
) -> DataFrame:
    """Explode to one row per cell in an inclusive range. The bounds are SQL templates with ``{0}`` for the axis."""
    for axis in AXES:
        indexes_sql = f"explode(sequence({lower_sql.format(axis)}, {upper_sql.format(axis)})) AS {axis}"
        df = df.selectExpr("*", indexes_sql)
    return df.withColumn(output_col, F.struct(*AXES)).drop(*AXES)


def _get_search_cells(
    grid_points: DataFrame, k: int, max_cell_size: float
) -> DataFrame:
    """Return, per point, a search radius (``reach``) guaranteed to contain its neighbours and the cells it covers.

    The smallest cell containing the point and at least k others gives an upper bound on the neighbour
    distance. Its cell at the next finer level has fewer than k others, so only a few points search any
    one cell and the join size stays near linear.
    """
    cell_keys = ["city", "side", "cell"]
    bounds = [
        F.expr(f"{func}(at.{axis}) AS {func}_{axis}")
        for axis in AXES
        for func in ("min", "max")
    ]
    dense_cells = (
        grid_points.groupBy(cell_keys)
        .agg(F.count("*").alias("size"), *bounds)
        .filter(f"size > {k:d}")
    )
    max_distance_sql = length("greatest(at.{0} - min_{0}, max_{0} - at.{0})")
    # Add a metre to include places whose distances tie after rounding.
    search_ranges = (
        lookup_join(grid_points.filter("nth = 1"), dense_cells, cell_keys, "left")
        .groupBy(*_POINT_KEYS, "at")
        .agg(
            F.expr(
                f"least(min(if(size IS NULL, NULL, side)), {max_cell_size}D) AS side"
            ),
            F.expr(f"least(min({max_distance_sql}) + 1.01, {max_cell_size}D) AS reach"),
        )
    )
    return _explode_cell_range(
        search_ranges,
        "floor((at.{0} - reach) / side)",
        "floor((at.{0} + reach) / side)",
        "cell",
    )


def _build_cell_edges(
    cores: DataFrame, cell_size: float, max_chord: float, points_per_cell: int
) -> DataFrame:
    """Return the edges between cells (``node``) that have a pair of places within ``max_chord``.

    Neighbouring cells are first compared on a sample of their points. If no sampled pair is in range and
    either cell has more points, both are subdivided and the subcells that are close enough are compared
    in turn, so no edge is missed. Positions are deduplicated, which guarantees termination.
    """
    points = materialize(cores.select("city", "node", "at").distinct())
    cells = _collect_cell_points(points, cell_size, points_per_cell)
    pairs = _explode_cell_range(
        cells, "cell.{0} - 2", "cell.{0} + 2", "far_cell"
    ).filter("cell < far_cell")
    pairs = pairs.join(_alias_as_other(cells), ["city", "far_cell"])

    cell_gap_sql = length("greatest(abs(cell.{0} - far_cell.{0}) - 1, 0)")
    is_near_sql = f"exists(points, here -> exists(far_points, there -> {chord_length_sql('here', 'there')} < {max_chord}D))"
    edge_cols, edges = ["city", "node", "other"], None
    while True:
        compared = materialize(
            pairs.filter(f"{cell_gap_sql} * {cell_size}D < {max_chord}D").selectExpr(
                *edge_cols,
                "cell",
                "far_cell",
                "has_more",
                "far_has_more",
                f"{is_near_sql} AS is_near",
            )
        )
        new_edges = compared.filter("is_near").select(edge_cols)
        edges = new_edges if edges is None else edges.union(new_edges)
        unresolved = compared.filter("NOT is_near AND (has_more OR far_has_more)").join(
            new_edges, edge_cols, "anti"
        )
        if unresolved.isEmpty():
            return edges
        cell_size /= 2
        cells = _collect_cell_points(points, cell_size, points_per_cell)
        pairs = (
            unresolved.selectExpr("city", "cell AS parent", "far_cell AS far_parent")
            .join(cells, ["city", "parent"])
            .join(_alias_as_other(cells), ["city", "far_parent"])
        )


def _collect_cell_points(points: DataFrame, cell_size: float, limit: int) -> DataFrame:
    """Sample up to ``limit`` points per non-empty cell, setting ``has_more`` if any were left out."""
    sample_window = Window.partitionBy("city", "node", "cell").orderBy(
        F.xxhash64("at"), "at"
    )
    parent_cell = F.expr(
        f"struct({', '.join(f'shiftright(cell.{axis}, 1) AS {axis}' for axis in AXES)})"
    )
    return materialize(
        points.withColumn("cell", _grid_cell(f"{cell_size}D"))
        .withColumn("nth", F.row_number().over(sample_window))
        .filter(F.col("nth") <= limit + 1)
        .groupBy("city", "node", "cell")
        .agg(
            F.expr(f"collect_list(if(nth <= {limit:d}, at, NULL)) AS points"),
            (F.count("*") > limit).alias("has_more"),
        )
        .withColumn("parent", parent_cell)
    )


def _alias_as_other(cells: DataFrame) -> DataFrame:
    aliases = [
        f"{name} AS far_{name}" for name in ("cell", "parent", "points", "has_more")
    ]
    return cells.selectExpr("city", "node AS other", *aliases)
