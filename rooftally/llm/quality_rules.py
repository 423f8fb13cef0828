"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Two base rules use fixed thresholds. The other cutoffs are calibrated on labelled documents per stratum
(for example, per language), so that with high confidence they reject at most a given fraction of the
good documents in any stratum. Calibration follows Learn then Test (Angelopoulos et al., 2021).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.columns import (
    WORD_PATTERN,
    null_safe_key,
    let,
    text_of,
    extract_words,
)
from rooftally.llm.running import GroupOrdering, running_min, running_sum
from rooftally.operators.joins import lookup_join
from rooftally.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95

# Calibrated rules as (numerator, denominator) metrics. Each rejects documents whose ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "long_words": ("word_chars", "n_words"),
}


def compute_quality_metrics(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``stratum`` and these metrics of each row's full text. Counts are 0 for null text.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols`` and ``n_capitals``: the number of ``#*$%&|<>`` characters and of upper-case letters;
    - ``n_lines`` and ``n_dup_lines``: the number of lines with a word, and how many duplicate an earlier one;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: whether the text has fewer than 20 words, or over 30% of them are in repeated 8-grams.
    """
    content = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(stratum).alias("stratum"),
        text_of(text).alias("text"),
        extract_words(text).alias("words"),
        F.filter(
            F.split(text_of(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return materialize(metrics.withColumn("base_failed", F.expr(base_failed_sql)))


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    label: str = "quality",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Calibrate on all labelled documents and return ``(stratum, rule, cutoff, n_good, good_rejected, bad_rejected)``.

    If the labelled documents are a random holdout, then with probability ``confidence`` the rules
    together reject at most ``max_false_rejection`` of the good documents (label 1) that pass the
    base rules, in all strata simultaneously. This guarantee relies on three multiple-testing
    corrections:

    - The error probability is split equally across strata (Bonferroni).
    - The false rejections that the exact binomial bound allows a stratum are split across its rules.
      Cutoffs on different metrics remove statistically equivalent blocks (Tukey, 1947), so the bound
      for their sum holds for their union.
    - A rule's cutoffs are nested and tested from loosest to strictest, so extra candidates incur no penalty.

    Among the passing cutoffs, each rule uses the most accurate one, breaking ties by the loosest.
    Rules that do not improve accuracy are omitted, as are strata with too few labels for the bound.
    Null labels are skipped, conflicting labels count as good, duplicate rows count once, and null
    is treated as its own stratum.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    doc_labels = labels.groupBy(F.col(doc_id).alias("doc_id")).agg(
        F.bool_or(F.col(label) == 1).alias("is_good")
    )
    holdout = (
        metrics.filter("NOT base_failed").distinct().join(doc_labels.dropna(), "doc_id")
    )
    rule_values = holdout.select(
        "stratum", "is_good", F.explode(_rule_values()).alias("rule", "value")
    )
    label_counts = materialize(
        rule_values.groupBy(
            null_safe_key("stratum").alias("key"), "stratum", "rule", "value"
        ).agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )

    strata = label_counts.groupBy("key").agg(
        F.expr(f"sum(good) div {len(RULES)} AS n_good")
    )
    limits = add_allowed_rejections(
        strata, max_false_rejection, (1 - confidence) / max(1, strata.count())
    )

    loosest_first = GroupOrdering(["key", "rule"], [F.desc("value")])
    candidates = loosest_first.before(
        loosest_first.in_blocks(label_counts),
        good_rejected=running_sum("good"),
        bad_rejected=running_sum("bad"),
        last_rejected=running_min("value"),
    )
    passed = lookup_join(
        candidates.filter("bad_rejected > good_rejected"), limits, ["key"]
    ).filter(f"{len(RULES)} * (good_rejected + 1) <= allowed + 1")
    ranking_key = F.expr(
        "struct(bad_rejected - good_rejected, (value + last_rejected) / 2 AS cutoff, good_rejected, bad_rejected)"
    )
    best = passed.groupBy("stratum", "rule", "n_good").agg(
        F.max(ranking_key).alias("best")
    )
    return best.select(
        "stratum",
        "rule",
        "best.cutoff",
        "n_good",
        "best.good_rejected",
        "best.bad_rejected",
    )


def add_allowed_rejections(strata: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Add to ``strata(key, n_good)`` the largest ``allowed`` with P(Binomial(n_good, rate) <= allowed) <= alpha.

    Strata where even 0 fails the bound are dropped. The probability mass function is computed by recurrence.
    Outcomes over 6 * sqrt(n) from the mean are skipped: they total under 1e-30 (Hoeffding), below double precision.
    """
    mean = F.col("n_good") * rate
    half_width = 6 * F.sqrt("n_good")
    outcomes = F.sequence(
        F.greatest(F.floor(mean - half_width), F.lit(0)),
        F.least(F.ceil(mean + half_width), "n_good"),
    )
    log_ratio = F.when(
        F.col("k") > 0, F.expr("ln((n_good - k + 1) / k)") + math.log(rate / (1 - rate))
    )
    stratum_window = Window.partitionBy("key")
    cumulative_window = stratum_window.orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        strata.withColumn("k", F.explode(outcomes))
        .withColumn("log_mass", F.sum(log_ratio.otherwise(0.0)).over(cumulative_window))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(stratum_window))
        )
        .withColumn(
            "p_value",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(stratum_window),
        )
        .filter(F.col("p_value") <= alpha)
        .groupBy("key", "n_good")
        .agg(F.max("k").alias("allowed"))
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules`` (rules whose cutoff is exceeded) and ``kept`` (no base or calibrated rule failed)."""
    by_stratum = cutoffs.groupBy(null_safe_key("stratum").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    with_cutoffs = lookup_join(
        metrics.withColumn("key", null_safe_key("stratum")), by_stratum, ["key"], "left"
    )
    exceeded = F.filter(
        "cutoffs", lambda entry: _rule_values()[entry["rule"]] > entry["cutoff"]
    )
    with_failures = with_cutoffs.select(
        *metrics.columns, F.coalesce(exceeded["rule"], F.array()).alias("failed_rules")
    )
    return with_failures.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _rule_values() -> Column:
    ratios = [
        F.zeroifnull(F.try_divide(numerator, denominator))
        for numerator, denominator in RULES.values()
    ]
    return F.map_from_arrays(F.lit(list(RULES)), F.array(*ratios))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. A hash check rules out most texts; the rest sort their n-grams."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    distinct_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(ngram_at(start).alias("text"), start.alias("start")),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(distinct_hashes) == F.size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )
