"""Link 64-bit fingerprints within a given Hamming distance, using sharded BK-trees.

Searching every tree for every fingerprint would be quadratic in the corpus size, so fingerprints are
first grouped into candidate *buckets*. If the bits are split into ``radius + 1`` bands, two fingerprints
within the radius match on at least one band (Manku, Jain and Das Sarma, 2007), and a bucket holds those
that match on one. An oversized bucket is split recursively on the bits that still vary within it.
This loses no links and bounds the bucket size.

Each bucket is split into shards with one BK-tree each, and every shard probes the trees of its bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.bk_tree import BkTree
from rooftally.llm.columns import let
from rooftally.llm.rows import stored
from rooftally.operators.joins import lookup_join

BUCKET_SIZE = 2048
SHARD_SIZE = 512

# Every fingerprint in a bucket satisfies ``fingerprint & mask == bits``.
_BUCKET_KEY = ["mask", "bits"]


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int = BUCKET_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(node, other)`` edges that connect all distinct ``fingerprints(fingerprint)`` within the radius.

    Each search returns a spanning forest of its matches, so a dense cluster produces about as many edges
    as it has fingerprints. Singleton buckets are not indexed. The trees are broadcast if their measured
    size fits the session's broadcast threshold; otherwise they are shuffled by bucket key.
    """
    if not 0 <= radius < 64 or bucket_size < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and bucket_size at least 2 ** radius"
        )

    @F.arrow_udf("nodes array<long>, edges array<int>")
    def build_tree(shards: pa.Array) -> pa.Array:
        tree_type = pa.struct(
            {"nodes": pa.list_(pa.int64()), "edges": pa.list_(pa.int32())}
        )
        return pa.array(
            [BkTree.of(shard.as_py())._asdict() for shard in shards], tree_type
        )

    shard_starts = F.sequence(F.lit(1), F.size("members"), F.lit(shard_size))
    exploded_shards = F.posexplode(
        F.transform(shard_starts, lambda start: F.slice("members", start, shard_size))
    )
    shards = stored(
        find_candidate_buckets(fingerprints, radius, bucket_size).select(
            *_BUCKET_KEY, exploded_shards.alias("shard", "probes")
        )
    )
    trees = shards.select(
        *_BUCKET_KEY,
        F.col("shard").alias("tree_shard"),
        build_tree("probes").alias("tree"),
    )
    searches = (
        lookup_join(shards, trees, _BUCKET_KEY)
        .filter("tree_shard <= shard")
        .select("probes", "tree")
    )
    return searches.mapInArrow(partial(_search, radius=radius), "node long, other long")


def find_candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return ``(mask, bits, members)`` for buckets of 2 to ``bucket_size`` distinct fingerprints."""
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 1))
        for band in range(radius + 1)
    ]
    signed_masks = [
        F.lit(mask - (mask >> 63 << 64)).cast("long") for mask in initial_masks
    ]
    assignments = _assign_buckets(fingerprints, F.array(*signed_masks))
    final_assignments = []
    while True:
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        bucket_stats = assignments.groupBy(_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_buckets = stored(
            bucket_stats.filter(F.col("size") > bucket_size).drop("size")
        )
        if oversized_buckets.isEmpty():
            break
        flagged = lookup_join(assignments, oversized_buckets, _BUCKET_KEY, "left")
        final_assignments.append(flagged.filter("varying IS NULL").drop("varying"))
        assignments = stored(
            _assign_buckets(
                flagged.filter("varying IS NOT NULL"),
                _refine_masks(F.col("varying"), radius),
            ).distinct()
        )

    members = F.sort_array(F.collect_set("fingerprint")).alias("members")
    return (
        reduce(DataFrame.unionByName, final_assignments, assignments)
        .groupBy(_BUCKET_KEY)
        .agg(members)
        .filter("size(members) > 1")
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("bits", F.expr("fingerprint & mask"))


def _refine_masks(varying_bits: Column, radius: int) -> Column:
    """Split the varying bits into bands and return one mask per band, covering it and all constant bits."""
    single_bits = F.expr("transform(sequence(0, 63), bit -> 1L << bit)")

    def build_masks(bits: Column) -> Column:
        def build_band_mask(band: Column) -> Column:
            band_bits = F.filter(bits, lambda _, index: index % (radius + 1) == band)
            return F.aggregate(
                band_bits,
                F.bitwise_not(varying_bits),
                lambda acc, bit: acc.bitwiseOR(bit),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(radius)), build_band_mask)

    return let(
        F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0),
        build_masks,
    )


def _search(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    link_type = pa.struct({"node": pa.int64(), "other": pa.int64()})
    for batch in batches:
        forests = [pa.array([], link_type)]
        for probes, tree in zip(batch["probes"], batch["tree"]):
            if forest := _build_spanning_forest(
                probes.as_py(), BkTree(**tree.as_py()), radius
            ):
                forests.append(pa.array(forest, link_type))
        yield pa.RecordBatch.from_struct_array(pa.concat_arrays(forests))


def _build_spanning_forest(
    probes: list[int], tree: BkTree, radius: int
) -> list[tuple[int, int]]:
    """Union-find the matches and return ``(node, root)`` for non-root nodes; a root is its component's minimum."""
    parent = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for probe in probes:
        for neighbour in tree.within(probe, radius):
            low, high = sorted((find_root(probe), find_root(neighbour)))
            if low != high:
                parent[high] = low
    return [(node, find_root(node)) for node in parent]
