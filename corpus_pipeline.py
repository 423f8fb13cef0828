"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT [--work WORK] [--max-distance BITS]

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages but the last preserve their input columns.
See each stage's underlying operator for how it handles nulls, duplicate rows and ties.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import byte_bpe
from rooftally.llm.batches import resolve_tokenizer_path
from rooftally.llm.columns import word_count
from rooftally.llm.exact_dedup import drop_exact_duplicates
from rooftally.llm.mixing import id_or_text, mix
from rooftally.llm.quality_ranker import drop_low_quality
from rooftally.llm.queries import (
    BYTE_BPE_FILE,
    read_table,
    fit_standard_ranker,
    compute_standard_rates,
)
from rooftally.llm.resuming import load_or_compute, compute_tables_version
from rooftally.llm.rows import pack_row, materialize_if_needed, unpack_row
from rooftally.llm.simhash import MAX_DISTANCE, drop_near_duplicates
from rooftally.session import build_session, set_default_arrow_batch_size


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring documents. A model fitted on the corpus labels estimates how many to drop."""
    set_default_arrow_batch_size(spark)
    return drop_low_quality(docs, fit_standard_ranker(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each cluster.

    Clusters are connected components of texts whose SimHashes, computed over three-word shingles, are
    within a Hamming distance of ``max_distance``.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, max_distance=max_distance)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their ID."""
    packed_df = pack_row(docs, id_or_text().alias("doc_id"), F.col("source"))
    return unpack_row(mix(packed_df, compute_standard_rates(docs, word_count("text"))))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, source, n_tokens, ids, round_trip_ok)``. A null text has no tokens."""
    set_default_arrow_batch_size(spark)
    tokens = byte_bpe.round_trip(
        "text", byte_bpe.load_ranks(resolve_tokenizer_path(BYTE_BPE_FILE))
    )
    return docs.select("doc_id", "source", "text", tokens.alias("tokens")).selectExpr(
        "doc_id",
        "source",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.ids AS ids",
        "tokens.decoded = binary(coalesce(string(text), '')) AS round_trip_ok",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def stages(
    max_distance: int,
) -> list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]:
    """Return :data:`STAGES` with a custom near-duplicate Hamming distance. Larger values tolerate more edits."""
    near_dedup_stage = partial(remove_near_copies, max_distance=max_distance)
    return [
        (name, near_dedup_stage if stage is remove_near_copies else stage)
        for name, stage in STAGES
    ]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result once in the shared checkpoint directory.

    If ``output_dir`` is given, the final result is written directly there. It must not already exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages(max_distance):
        result_df = stage(spark, docs, sf_dir)
        if output_dir and name == STAGES[-1][0]:
            result_df.write.parquet(output_dir)
            return spark.read.parquet(output_dir)
        docs = materialize_if_needed(result_df, docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` and skip stages that have already completed.

    Checkpoints are keyed by the version of ``documents`` and ``labels`` and by ``max_distance``, so changing
    any of these reruns all stages. Code and vocabulary changes are not detected; use a new directory for those.
    """
    docs = read_table(spark, sf_dir, "documents")
    version = f"{compute_tables_version(docs, read_table(spark, sf_dir, 'labels'))}-{max_distance}"
    for name, stage in stages(max_distance):
        docs = load_or_compute(
            spark, f"{work_dir}/{version}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the encoded documents")
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--work",
        help="shared folder that keeps finished stages, for going on after a stop",
    )
    parser.add_argument(
        "--max-distance",
        type=int,
        default=MAX_DISTANCE,
        help="bits in which near copies may differ",
    )
    arguments = parser.parse_args()
    spark = build_session(arguments.cores)
    if arguments.work:
        run_with_checkpoints(
            spark, arguments.data, arguments.work, arguments.max_distance
        ).write.parquet(arguments.out)
    else:
        run(spark, arguments.data, arguments.out, arguments.max_distance)


if __name__ == "__main__":
    main()
