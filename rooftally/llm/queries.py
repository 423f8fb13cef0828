"""Predefined corpus reports: functions of ``(spark, data_dir)`` that apply an operator to a full table.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``, each as a file or
directory named ``<table>.parquet``. ``sql/`` has DuckDB equivalents for the parts that SQL can express.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm import byte_bpe, mixing, quality_rules
from rooftally.llm.batches import resolve_tokenizer_path
from rooftally.llm.chats import format_chats
from rooftally.llm.columns import text_of, word_count, extract_words
from rooftally.llm.exact_dedup import find_exact_duplicates
from rooftally.llm.importance import fit_importance, rank_by_importance
from rooftally.llm.licences import scan_licences
from rooftally.llm.periodic_runs import collapse_runs, longest_run
from rooftally.llm.quality_ranker import Ranker, fit_to_labels, rank_documents
from rooftally.llm.simhash import find_near_duplicates
from rooftally.llm.substring_dedup import remove_repeated_passages
from rooftally.llm.token_counts import count_tokens, prove_whole_tokens
from rooftally.llm.warc_captures import (
    archive_pages,
    assemble_captures,
    extract_metadata_field,
    with_originals,
)
from rooftally.llm.warc_files import read_records, sha1_base32
from rooftally.session import set_default_arrow_batch_size
from rooftally.sources.scratch import materialize, new_scratch_path

# Standard mix: weights cycle 5, 2, 1 by source name, the budget is 150% of all words, and rates are capped at 2x.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_RATE = 2.0

GOOD_FROM_SCORE = 0.3
SAMPLE_PERCENT = 10
CONTEXT_TOKENS = 2048
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_duckdb_sql(name: str) -> str:
    """Load a SQL statement from ``sql/`` by name."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def compute_standard_rates(docs: DataFrame, size: Column | str) -> DataFrame:
    """Compute the repetition rates for the standard mix."""
    sizes = mixing.compute_source_sizes(docs, size)
    return mixing.compute_repetition_rates(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        BUDGET_RATIO,
        MAX_RATE,
    )


def fit_standard_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Fit a quality model on 80% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_to_labels(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's target, and the number of words it contributes to the mix."""
    docs = read_table(spark, data_dir, "documents")
    row_number = F.monotonically_increasing_id().alias("row_number")
    draw_id = mixing.id_or_text().alias("draw_id")
    doc_sizes = materialize(
        docs.select(
            row_number, draw_id, "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed = mixing.mix(
        doc_sizes,
        compute_standard_rates(doc_sizes, "size"),
        doc_id="draw_id",
        show_left_out=True,
    )
    by_row = mixed.groupBy(
        "row_number", "doc_id", "source", "size", "source_size", "target"
    )
    copy_counts = by_row.agg(F.count("copy").alias("copies"))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "licences", "licence_sentences", "n_unknown_sentences"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The document with the largest ID in each group is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant spans, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive all pages to the new directory ``out``, read them back, and report how each was stored."""
    out = out or new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), out)
    record_type = F.col("record_type")
    payload = F.col("payload")
    records = read_records(spark, out).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.when(record_type == "request", F.col("target_uri")).alias("target_uri"),
        F.when(
            record_type == "metadata",
            extract_metadata_field(payload, "page-id").try_cast("long"),
        ).alias("page_id"),
        F.when(record_type == "response", F.octet_length(payload).cast("long")).alias(
            "size"
        ),
        F.when(record_type == "response", sha1_base32(payload)).alias("digest"),
    )
    return with_originals(assemble_captures(records)).selectExpr(
        "get(metadata, 0).page_id AS page_id",
        "coalesce(original.response, response).size AS payload_bytes",
        "coalesce(original.response, response).digest AS payload_digest",
        "response.record_type AS record_type",
        "get(original.metadata, 0).page_id AS refers_to",
        "get(requests, 0).target_uri AS target_uri",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it passes the quantile cutoff."""
    ranked = rank_documents(
        read_table(spark, data_dir, "documents"), fit_standard_ranker(spark, data_dir)
    )
    predicted = (F.col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted")
    return ranked.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "kept"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded bytes."""
    vocabulary = byte_bpe.load_ranks(
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", byte_bpe.round_trip("text", vocabulary).alias("tokens")
    ).selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(tokens.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    whole_tokens = prove_whole_tokens(
        resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    )
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(text_of("text")).cast("long").alias("n_bytes"),
        count_tokens("text", whole_tokens).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    metrics = quality_rules.compute_quality_metrics(
        read_table(spark, data_dir, "documents")
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return quality_rules.apply_cutoffs(metrics, cutoffs).select(
        "doc_id", *metric_columns, "kept", "failed_rules"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of the runs and the collapsed text."""
    run_lines_sql = "transform(runs, run -> format_string('%d,%d,%d\\n', run.start, run.length, run.period))"
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run("runs"))
        .select(
            "doc_id",
            F.expr("bigint(size(runs)) AS n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period AS exponent_milli"),
            F.expr(f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256"),
            _words_digest("collapsed").alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-grams, and a digest of the remaining words."""
    set_default_arrow_batch_size(spark)
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _words_digest("kept_text").alias("kept_sha256"),
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    set_default_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    importance = fit_importance(
        docs, read_table(spark, data_dir, "benchmark"), with_pairs=False
    )
    ranked = rank_by_importance(docs, importance, SAMPLE_PERCENT)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def _words_digest(text: str) -> Column:
    return F.sha2(F.array_join(extract_words(text), " "), 256)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
