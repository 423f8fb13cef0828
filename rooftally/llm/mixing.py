"""Mix sources to target weights by upsampling or downsampling whole documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.columns import null_safe_key, text_of, uniform
from rooftally.llm.rows import pack_row, unpack_row
from rooftally.llm.running import GroupOrdering, running_sum
from rooftally.operators.joins import lookup_join
from rooftally.sources.scratch import materialize


def compute_source_sizes(
    docs: DataFrame, size: Column | str, source: str = "source"
) -> DataFrame:
    """Return token totals as ``(source, source_size)``. Null sources form one group; a null size counts as 0."""
    total = F.zeroifnull(F.sum(size)).cast("long").alias("source_size")
    return materialize(docs.groupBy(F.col(source).alias("source")).agg(total))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    source_order = GroupOrdering([], [F.asc_nulls_last("source")])
    ranked = source_order.before(
        source_order.in_blocks(sizes.select("source")), rank=running_sum(F.lit(1))
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_repetition_rates(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_rate: float
) -> DataFrame:
    """Return ``(source, source_size, target, rate)``, where ``target`` is the source's token allocation.

    A budget of ``budget_ratio`` times the total token count is allocated in proportion to ``weights(source,
    weight)``. No source is repeated more than ``max_rate`` times; any excess is redistributed to the
    other sources by weight. If every source is capped, the total falls short of the budget.

    A source with no positive weight or no tokens has target and rate 0. Multiple weights for one source
    are summed. Each iteration collects three aggregates to the driver and, until convergence, caps at
    least one more source.
    """
    source_weights = weights.groupBy(null_safe_key("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sizes.withColumn("key", null_safe_key("source"))
        .join(source_weights, "key", "left")
        .select(
            "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * float(max_rate)

    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= capacity
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (budget_ratio * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight

    target = F.least(weight * tokens_per_weight, capacity)
    rate = F.least(F.zeroifnull(F.try_divide(target, size)), F.lit(float(max_rate)))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def id_or_text(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Return a sampling key for :func:`mix` that uses a text hash for null IDs. Other rows sample as before."""
    return F.struct(
        F.col(doc_id).alias("id"),
        F.when(F.isnull(doc_id), F.xxhash64(text_of(text))).alias("text_hash"),
    )


def mix(
    docs: DataFrame,
    rates: DataFrame,
    *,
    doc_id: Column | str = "doc_id",
    source: str = "source",
    seed: int = 0,
    show_left_out: bool = False,
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, and once more with probability ``rate % 1``.

    Adds ``source_size``, ``target`` and ``rate`` from :func:`compute_repetition_rates`, and a 1-based
    ``copy`` index. With ``show_left_out``, an unsampled document is emitted once with a null
    ``copy``. The documents are not shuffled unless ``rates`` is too large to broadcast.

    Sampling uses a hash of the seed and the ID, so it is deterministic across reruns and task retries.
    Rows with the same ID, including null, share a random value and are not deduplicated; pass
    :func:`id_or_text` if IDs may be missing. Sources missing from ``rates`` are not sampled.
    """
    rows = pack_row(
        docs, null_safe_key(source).alias("key"), uniform(seed, doc_id).alias("draw")
    )
    with_rates = lookup_join(
        rows,
        rates.select(
            null_safe_key("source").alias("key"), "source_size", "target", "rate"
        ),
        ["key"],
        "left",
    )
    num_copies = (
        F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("int")
    ).cast("int")
    explode_fn = F.explode_outer if show_left_out else F.explode
    exploded = with_rates.withColumn(
        "copy", explode_fn(F.when(num_copies > 0, F.sequence(F.lit(1), num_copies)))
    )
    return unpack_row(exploded, "source_size", "target", "rate", "copy")
