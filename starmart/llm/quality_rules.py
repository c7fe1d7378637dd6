"""Document- and host-level quality rules, implemented with built-in DataFrame functions only.

A host is blocked if most of its documents fail the rules, which also removes its documents that pass. A small host's
failure rate is noisy, so each host's rate is shrunk towards the mean across hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column
from starmart.llm import text
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Bounds on the prior's effective sample size. The minimum stops a single document from deciding a host's verdict.
# The maximum lets a large host's own data dominate, however similar the other hosts are.
MIN_PRIOR_DOCS = 2.0
MAX_PRIOR_DOCS = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document thresholds, with ratios as integer percentages, and the maximum failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_words_pct: int = 50
    max_symbols_per_word_pct: int = 10
    max_dup_lines_pct: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the columns of :func:`compute_text_metrics`."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_words_pct * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_word_pct * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_lines_pct * F.col("n_lines"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by its mean and effective sample size in documents."""

    mean: float
    docs: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit the prior to host failure rates by the method of moments, subtracting the sampling variance."""
        rate = F.col("host_failures") / F.col("host_docs")
        moments = host_stats.agg(
            F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))
        ).first()
        mean, variance, mean_inv_size = (moment or 0.0 for moment in moments)
        excess_var = variance - mean * (1 - mean) * mean_inv_size
        prior_docs = (
            mean * (1 - mean) * (1 - mean_inv_size) / excess_var - 1
            if excess_var > 1e-12
            else MAX_PRIOR_DOCS
        )
        return cls(
            round(mean, 12),
            round(min(max(prior_docs, MIN_PRIOR_DOCS), MAX_PRIOR_DOCS), 6),
        )

    def shrink(self, num_failures: Column, num_docs: Column) -> Column:
        """Return the posterior mean failure rate."""
        return (num_failures + self.mean * self.docs) / (num_docs + self.docs)


def evaluate_documents(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its metrics, ``failed_rules``, host verdict and ``kept`` flag.

    A document is kept if it passes every rule and its host is not blocked. A null text has no words and fails as too
    short; there is no maximum length. Documents without a host are evaluated on the rules alone. IDs may be null or
    duplicated, and every row counts towards its host. A metric or rate exactly at its threshold passes. Other columns
    are ignored regardless of their names, and empty input produces empty output.
    """
    failed_rules = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.failures().items()))
    )
    doc_metrics = materialize(compute_text_metrics(docs, host)).withColumn(
        "failed_rules", failed_rules
    )
    host_verdicts = evaluate_hosts(doc_metrics, rules.max_host_failure_rate)
    return (
        lookup_join(doc_metrics, host_verdicts, ["host"])
        .fillna({"host_blocked": False})
        .withColumn("kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked"))
    )


def evaluate_hosts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed ``host_failure_rate`` and a verdict."""
    host_stats = materialize(
        evaluated_docs.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
        )
    )
    rate = BetaPrior.fit(host_stats).shrink(F.col("host_failures"), F.col("host_docs"))
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def compute_text_metrics(docs: DataFrame, host: ColumnOrName) -> DataFrame:
    """Return ``doc_id``, ``host`` and the per-row metrics used by the quality rules.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words in three-word windows that occur more than once
    in the text.
    """
    tokenized = docs.select(
        "doc_id",
        as_column(host).alias("host"),
        F.regexp_count(text.null_to_empty("text"), F.lit(SYMBOL)).alias("n_symbols"),
        F.filter(text.lines("text"), text.has_words).alias("lines"),
        text.words("text").alias("words"),
    ).withColumn("windows", _sorted_windows(F.col("words")))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _sorted_windows(words: Column) -> Column:
    """Return the ``hash`` and ``start`` of every sliding window, sorted so that duplicates are adjacent."""
    num_windows = F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, shift + 1, num_windows) for shift in range(WINDOW_WORDS))
    )
    return F.sort_array(
        F.transform(
            windows,
            lambda window, start: F.struct(
                F.xxhash64(window).alias("hash"), start.alias("start")
            ),
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicates in the sorted ``windows``."""

    def is_repeated(window: Column, index: Column) -> Column:
        return (window.hash == F.get(windows, index - 1).hash) | (
            window.hash == F.get(windows, index + 1).hash
        )

    def merge_interval(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return F.struct(
            (acc.words + end - F.greatest(start, acc.end)).alias("words"),
            end.alias("end"),
        )

    starts = F.sort_array(F.filter(windows, is_repeated).start)
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), merge_interval
    ).words
