"""Helpers for passing wide rows through an operator and filtering them without a shuffle.

Operators compute their results on narrow tables. To apply a result, each row is identified by its
*address*: its Parquet file and its row index in that file. Addresses are stable across task retries,
need no unique ID, and can be encoded as bitmaps and broadcast to the tasks that scan those files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.running import GroupOrdering, running_sum
from rooftally.sources.files import delete_on_exit
from rooftally.sources.scratch import materialize, new_scratch_path

ADDRESS_COLUMNS = ["file", "position"]

# A bitmap covers 4,096 rows in 512 bytes, so one broadcast holds 32 MB and covers 268 million rows.
BITMAPS_PER_BROADCAST = 1 << 16


def stored(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Write DataFrames with the same schema sequentially to a new scratch table, and read it back.

    The table is stored as Parquet in the shared scratch directory and deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    delete_on_exit(spark, path)
    for other_df in other_dfs:
        other_df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame, source: DataFrame) -> DataFrame:
    """Materialize ``df`` with :func:`stored`, unless the step that derived it from ``source`` already wrote it."""
    is_written = _is_plain_parquet_scan(df) and set(df.inputFiles()) - set(
        source.inputFiles()
    )
    return df if is_written else stored(df)


def pack_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct so their names cannot collide with ``extra_columns``."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of ``row`` followed by ``extra_columns``, which replace fields of the same name."""
    replaced = {name.lower() for name in extra_columns}
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in names], *extra_columns
    )


def with_row_address(df: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and add its unique address as ``file`` and ``position``.

    A plain Parquet scan is addressed in place. Anything else is materialized first, including a scan
    with overlapping paths, since reading a file twice would give two rows the same address.
    """
    if not _is_plain_parquet_scan(df):
        df = stored(df)
    metadata = df.metadataColumn("_metadata")
    return pack_row(
        df,
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("position"),
    )


def keep_rows_by_address(
    rows: DataFrame, addresses: DataFrame, per_broadcast: int = BITMAPS_PER_BROADCAST
) -> DataFrame:
    """Return the rows whose address is in ``addresses``."""
    return _filter_by_bitmaps(rows, addresses, True, per_broadcast)


def drop_rows_by_address(
    rows: DataFrame, addresses: DataFrame, per_broadcast: int = BITMAPS_PER_BROADCAST
) -> DataFrame:
    """Return the rows whose address is not in ``addresses``."""
    return _filter_by_bitmaps(rows, addresses, False, per_broadcast)


def _is_plain_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    # Detect overlapping paths: the relation lists a file once per read, while the DataFrame deduplicates them.
    return len(plan.relation().inputFiles()) == len(df._jdf.inputFiles())


def _filter_by_bitmaps(
    rows: DataFrame, addresses: DataFrame, keep_matches: bool, per_broadcast: int
) -> DataFrame:
    """Filter rows in batches, each with one size-bounded broadcast. A batch scans only its own files."""
    bitmaps = materialize(_build_bitmaps(addresses))
    bit = F.expr("getbit(bitmap[int(position >> 6 & 63)], int(position & 63))")

    def filter_batch(in_batch: Column) -> DataFrame:
        batch_rows = rows.withColumn("block", F.shiftright("position", 12)).filter(
            in_batch
        )
        joined = batch_rows.join(
            F.broadcast(bitmaps.filter(in_batch)), ["file", "block"], "left"
        )
        return joined.filter(F.coalesce(bit, F.lit(0)) == int(keep_matches)).select(
            rows.columns
        )

    if bitmaps.count() <= per_broadcast:
        return filter_batch(F.lit(True))

    # Each batch is written before the next starts, so executors hold one broadcast at a time.
    return stored(*map(filter_batch, _build_range_filters(bitmaps, per_broadcast)))


def _build_bitmaps(addresses: DataFrame) -> DataFrame:
    words = addresses.groupBy(
        "file",
        F.expr("position >> 12 AS block"),
        F.expr("int(position >> 6 & 63) AS word"),
    ).agg(F.expr("bit_or(1L << int(position & 63)) AS bits"))
    blocks = words.groupBy("file", "block").agg(
        F.expr("map_from_entries(collect_list((word, bits))) AS words")
    )
    return blocks.selectExpr(
        "file",
        "block",
        "transform(sequence(0, 63), i -> coalesce(words[i], 0L)) AS bitmap",
    )


def _build_range_filters(bitmaps: DataFrame, per_broadcast: int) -> list[Column]:
    """Build predicates that split the address space into ranges of at most ``per_broadcast`` bitmaps.

    Only the range boundaries are collected, regardless of the number of files, and a boundary may fall
    inside a file. The conditions on ``file`` alone let Spark prune files.
    """
    ordering = GroupOrdering([], ["file", "part"])
    blocks = ordering.in_blocks(bitmaps.selectExpr("file", "block AS part"))
    numbered = ordering.before(blocks, ahead=running_sum(F.lit(1)))
    boundaries = sorted(
        numbered.filter(f"ahead > 0 AND ahead % {per_broadcast} = 0")
        .select("file", "part")
        .collect()
    )
    lower_bounds = [
        f"file >= {file}L AND (file > {file}L OR block >= {block})"
        for file, block in boundaries
    ]
    upper_bounds = [
        f"file <= {file}L AND (file < {file}L OR block < {block})"
        for file, block in boundaries
    ]
    return [
        F.expr(f"{lower} AND {upper}")
        for lower, upper in zip(["true", *lower_bounds], [*upper_bounds, "true"])
    ]
