"""Approximate kNN join that finds similar homes at other addresses by location, price and area.

Homes are sorted along a Z-order curve, and each is compared with the block of homes around its position
on the curve (Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce", 2012).
Blocks are split by row count, so they adapt to any density, and several rotated curves compensate for
each other's discontinuities. The neighbours are approximate, but the reported distances are exact.

In a large community, a home's neighbours on a curve tend to share its address. Most curves therefore split
the addresses into two sides, each of which searches only the other. Two more curves guarantee enough
candidates for every home: one separates a city's largest address from all others, and one is not split.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.sphere import EARTH_RADIUS_M, position
from rooftally.operators.joins import lookup_join
from rooftally.operators.ordered import add_running_totals
from rooftally.schemas import LISTING_KEY, LISTING_KEYS
from rooftally.session import set_default_arrow_batch_size
from rooftally.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distance in kilometres equivalent to a factor of e in price or area.
KM_PER_LOG_RATIO = 10

NUM_CURVES = 12
HOMES_PER_BLOCK = 256

_NUM_DIMENSIONS = 5
_STEPS_PER_KM = 512
_SEARCH_KEYS = ["city", "curve", "side"]
_CURVE_ORDER = ["high_code", "low_code", "listing_id", "is_asking"]
_NEIGHBOURS_SCHEMA = "listing_id long, similar_id long, distance double, city string"


def find_similar_homes(
    homes: DataFrame,
    count: int = 5,
    num_curves: int = NUM_CURVES,
    block_size: int = HOMES_PER_BLOCK,
) -> DataFrame:
    """Return each home's ``count`` nearest homes (all if fewer exist) at other addresses in its city, ranked by distance.

    ``homes`` has one row per listing, with ``address``, coordinates, and a positive price and area.
    ``distance`` is the Euclidean norm of the great-circle kilometres and the two scaled log ratios. Compute
    and shuffle size are linear in the number of homes, and each task processes one block at a time.
    """
    if num_curves < 2 or block_size < 8 * count:
        raise ValueError("too few curves, or too small a block, to find enough homes")
    projected = _project_onto_curves(
        _build_feature_vectors(homes), num_curves
    ).repartitionByRange(*_SEARCH_KEYS, *_CURVE_ORDER)
    indexed = add_running_totals(
        materialize(projected.withColumn("range", F.spark_partition_id())),
        group=_SEARCH_KEYS,
        block=["range"],
        order=_CURVE_ORDER,
        totals={
            "asking": F.expr("int(is_asking)"),
            "offered": F.expr("int(NOT is_asking)"),
        },
    )
    collect_homes = F.expr("collect_list((listing_id, address, point))")

    # Each candidate block overlaps a quarter of each adjacent block. A block's queries are split into batches.
    blocks_sql = f"explode(sequence(greatest(offered - {block_size // 4}, 0) div {block_size}, (offered + {block_size // 4}) div {block_size}))"
    candidates = indexed.filter("NOT is_asking").withColumn("block", F.expr(blocks_sql))
    queries = indexed.filter("is_asking").withColumn(
        "block", F.expr(f"offered div {block_size}")
    )
    batches = lookup_join(
        queries.groupBy(
            *_SEARCH_KEYS, "block", F.expr(f"asking div {block_size} AS batch")
        ).agg(collect_homes.alias("askers")),
        candidates.groupBy(*_SEARCH_KEYS, "block").agg(collect_homes.alias("offers")),
        [*_SEARCH_KEYS, "block"],
    )

    set_default_arrow_batch_size(homes.sparkSession)
    neighbours = batches.select("city", "askers", "offers").mapInArrow(
        partial(_find_nearest, count), _NEIGHBOURS_SCHEMA
    )
    pairs = (
        neighbours.repartition(*LISTING_KEY)
        .groupBy(*LISTING_KEY, "similar_id")
        .agg(F.min("distance").alias("distance"))
    )
    rank = F.row_number().over(
        Window.partitionBy(LISTING_KEY).orderBy("distance", "similar_id")
    )
    ranked = pairs.select(
        *LISTING_KEYS, rank.alias("similar_rank"), "similar_id", "distance"
    )
    return ranked.filter(f"similar_rank <= {count}")


def _build_feature_vectors(homes: DataFrame) -> DataFrame:
    """Return each home's feature vector (``point``, in km), address hash and a flag for its city's largest address."""
    location = position("lng", "lat")
    log_features = [
        KM_PER_LOG_RATIO * F.ln(name) for name in ("total_price", "gross_area")
    ]
    point = F.array(*[location[axis] / 1000 for axis in "xyz"], *log_features)
    points = materialize(
        homes.select(
            *LISTING_KEYS, F.xxhash64("address").alias("address"), point.alias("point")
        )
    )
    address_counts = points.groupBy("city", "address").count()
    largest_addresses = address_counts.groupBy("city").agg(
        F.expr("max((count, address)).address AS largest")
    )
    return lookup_join(points, largest_addresses, ["city"]).selectExpr(
        *points.columns, "address = largest AS is_largest"
    )


def _project_onto_curves(points: DataFrame, num_curves: int) -> DataFrame:
    """Return two rows per home and curve: a candidate on its own ``side`` and a query on the side it searches."""
    rng = np.random.default_rng(0)
    # Each axis has a direction and an offset. The offset keeps any point on Earth between 0 and 2**24 steps.
    transforms = [
        np.column_stack(
            [
                np.linalg.qr(rng.normal(size=[_NUM_DIMENSIONS] * 2))[0],
                rng.uniform(8192, 16384, _NUM_DIMENSIONS),
            ]
        )
        for _ in range(num_curves)
    ]
    transforms_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in matrix.ravel())})"
        for matrix in transforms
    )

    def quantize_sql(axis: int) -> str:
        start = axis * (_NUM_DIMENSIONS + 1)
        terms = [f"axes[{start + n}] * point[{n}]" for n in range(_NUM_DIMENSIONS)] + [
            f"axes[{start + _NUM_DIMENSIONS}]"
        ]
        return f"bigint(({' + '.join(terms)}) * {_STEPS_PER_KM}) AS steps_{axis}"

    def interleave_bits_sql(shift: int) -> str:
        # Parsing binary digits as base 32 spreads them five bits apart.
        spread_bits = [
            f"bigint(conv(bin(steps_{n} >> {shift} & 4095), 32, 10)) << {n}"
            for n in range(_NUM_DIMENSIONS)
        ]
        return " | ".join(f"({bits})" for bits in spread_bits)

    own_side_sql = "CASE curve WHEN 0 THEN false WHEN 1 THEN is_largest ELSE xxhash64(address, curve) < 0 END"
    return (
        points.selectExpr("*", f"posexplode(array({transforms_sql})) AS (curve, axes)")
        .selectExpr("*", *map(quantize_sql, range(_NUM_DIMENSIONS)))
        .selectExpr(
            "*",
            f"{interleave_bits_sql(12)} AS high_code",
            f"{interleave_bits_sql(0)} AS low_code",
            f"{own_side_sql} AS own_side",
        )
        .selectExpr("*", "explode(array(false, true)) AS is_asking")
        .selectExpr(
            "city",
            "curve",
            "own_side != (is_asking AND curve > 0) AS side",
            *_CURVE_ORDER,
            "address",
            "point",
        )
    )


def _find_nearest(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one block at a time, yielding its neighbour pairs before processing the next."""
    for batch in batches:
        for city, queries, candidates in zip(*batch.columns):
            pairs = pa.RecordBatch.from_struct_array(
                _find_nearest_in_block(queries.values, candidates.values, count)
            )
            yield pairs.append_column("city", pa.repeat(city, pairs.num_rows))


def _find_nearest_in_block(
    queries: pa.StructArray, candidates: pa.StructArray, count: int
) -> pa.StructArray:
    (ids, addresses, points), (other_ids, other_addresses, other_points) = map(
        _to_numpy_arrays, (queries, candidates.sort(by="listing_id"))
    )
    squared_diffs = (points[:, :, None] - other_points[:, None, :]) ** 2
    diameter_km = 2 * EARTH_RADIUS_M / 1000
    arcs_km = diameter_km * np.arcsin(
        np.minimum(np.sqrt(squared_diffs[:3].sum(axis=0)) / diameter_km, 1)
    )
    distances = np.where(
        addresses[:, None] == other_addresses,
        np.inf,
        np.sqrt(arcs_km**2 + squared_diffs[3:].sum(axis=0)),
    )

    nearest_idx = np.argpartition(distances, min(count, len(candidates)) - 1, axis=1)[
        :, :count
    ]
    query_idx, top_k_idx = np.nonzero(
        np.isfinite(np.take_along_axis(distances, nearest_idx, axis=1))
    )
    nearest_idx = nearest_idx[query_idx, top_k_idx]
    return pa.StructArray.from_arrays(
        [ids[query_idx], other_ids[nearest_idx], distances[query_idx, nearest_idx]],
        ["listing_id", "similar_id", "distance"],
    )


def _to_numpy_arrays(
    homes: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, addresses, points = homes.flatten()
    return (
        ids.to_numpy(),
        addresses.to_numpy(),
        points.flatten().to_numpy().reshape(-1, _NUM_DIMENSIONS).T.copy(),
    )
