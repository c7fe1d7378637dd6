"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each source is repeated in full as many times as its target allows. The remainder is filled with documents whose hash
is below a threshold, found from histograms of word counts by hash bucket. The threshold grows with the budget, so a
smaller mix is always a subset of a larger one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import text
from starmart.llm.documents import unique_column_name
from starmart.operators.joins import lookup_join, null_safe_join
from starmart.operators.running import number_rows, with_running_aggregates
from starmart.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def mix_report(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Report how many times each input row is sampled under each budget.

    The output columns are ``doc_id``, ``budget``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken``. Sizes are word counts, and a budget is a multiple of the total size of ``docs``.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned round-robin to the
    sources in code point order, nulls last. Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed to the other sources by weight. Documents are never split, so a source's total ``taken``
    words differ from its target by at most half a document.

    A null source is treated like any other. A null or empty text has size 0 and is never sampled, and texts may have
    any length. Rows with the same id and text, including null ids, are sampled together. A document is included if
    including and excluding it are equally close to the target. Other columns are ignored, and empty input produces
    no rows.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    plan = _build_sampling_plan(doc_sizes, weights, budgets, max_repeats)
    num_copies = _copies(
        F.col("size") > 0, F.col("hash"), F.struct("repeats", "threshold")
    )
    return lookup_join(doc_sizes, plan, ["source"]).select(
        *("doc_id", "budget", "source", "size", "source_size", "target"),
        num_copies.alias("copies"),
        (num_copies * F.col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, weights: Weights, budget: float, max_repeats: float, seed: int = 0
) -> DataFrame:
    """Emit each row of ``docs`` as many times as :func:`mix_report` samples it, with a 1-based ``copy`` index.

    An existing ``copy`` column is overwritten, and all other columns pass through.
    """
    plan = _build_sampling_plan(
        _compute_doc_sizes(docs, seed), weights, [budget], max_repeats
    )
    quota_column = unique_column_name(docs, "share")
    source_quotas = plan.select(
        "source", F.struct("repeats", "threshold").alias(quota_column)
    )
    rows = docs.select("source", F.struct("*").alias("row"))
    num_copies = _copies(text.has_words("text"), _hash(seed), F.col(quota_column))
    return (
        lookup_join(rows, source_quotas, ["source"])
        .select("row.*", quota_column)
        .withColumn(quota_column, F.array_repeat(F.lit(0), num_copies.cast("int")))
        .withColumn(
            "copy", F.explode(F.transform(quota_column, lambda _, index: index + 1))
        )
        .drop(quota_column)
    )


def _hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS
    )


def _copies(has_words: Column, doc_hash: Column, quota: Column) -> Column:
    return F.when(
        has_words, quota.repeats + (doc_hash < quota.threshold).cast("bigint")
    ).otherwise(0)


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.size(text.words("text")).cast("bigint")
    return materialize(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _hash(seed).alias("hash")
        )
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``repeats`` and ``threshold`` for each source and budget.

    The source is repeated in full ``repeats`` times, and documents with a hash below ``threshold`` get one extra copy.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = source_targets(_add_weights(sources, weights), budgets, max_repeats)
    repeats = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    remainder = F.col("target") - repeats * F.col("source_size")
    return hash_thresholds(
        doc_sizes.filter("size > 0"),
        targets.withColumns({"repeats": repeats, "wanted": remainder}),
    )


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "weight", start=0)
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[F.col("weight") % len(weights)],
    )


def source_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute the ``target`` per ``budget`` for each row of ``source``, ``source_size`` and ``weight``.

    This is weighted water-filling: each source gets its weight times a common rate, up to its cap. As the rate rises,
    sources reach their caps in order of size / weight. For each source, assuming that all preceding sources are capped
    gives a lower bound on the true rate. The bound is tight for one source, so the true rate is the largest candidate.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_size, total_weight = sources.agg(
        F.zeroifnull(F.sum(size)), F.zeroifnull(F.sum(weight))
    ).first()
    prefix_sums = {"earlier_size": size, "earlier_weight": weight}
    running_totals = with_running_aggregates(
        sources.filter(weight > 0), [size / weight, "source"], prefix_sums
    )
    uncapped_weight = F.greatest(total_weight - F.col("earlier_weight"), weight)
    candidate_rates = (
        (budget * total_size - max_repeats * F.col("earlier_size")) / uncapped_weight
        for budget in budgets
    )
    rates = dict(
        zip(
            budgets,
            running_totals.agg(
                *(F.zeroifnull(F.max(rate)) for rate in candidate_rates)
            ).first(),
        )
    )
    targets = (
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.least(weight * rate, size * max_repeats).alias("target"),
        )
        for budget, rate in rates.items()
    )
    return sources.select("source", "source_size", F.inline(F.array(*targets)))


def hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the ``threshold`` whose sample is closest in size to each target (``source``, ``budget``, ``wanted``).

    A threshold selects the rows of ``doc_sizes`` (``source``, ``size``, ``hash``) with a lower hash. Each pass sums
    sizes into 4,096 hash buckets and moves the threshold to the bucket where the cumulative size reaches ``wanted``.
    The next pass scans only the documents in that boundary bucket, until it contains a single hash.
    """
    preceding_window = (
        Window.partitionBy("source", "budget")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pending = materialize(targets.withColumn("threshold", F.lit(0).cast("bigint")))
    passthrough_columns = [name for name in targets.columns if name != "wanted"]
    resolved = pending.filter("wanted <= 0").drop("wanted")
    pending = pending.filter("wanted > 0")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket, parent_bucket = (
            F.shiftleft(F.shiftright("hash", bits), bits)
            for bits in (shift, shift + BUCKET_BITS)
        )
        histogram = doc_sizes.groupBy(
            "source", parent_bucket.alias("threshold"), bucket.alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            (F.min("hash") == F.max("hash")).alias("single"),
        )
        boundaries = materialize(
            null_safe_join(histogram, pending, ["source", "threshold"], "inner")
            .withColumn(
                "wanted",
                F.col("wanted") - F.zeroifnull(F.sum("size").over(preceding_window)),
            )
            .filter("wanted > 0 AND wanted <= size")
            .select(
                *passthrough_columns,
                "wanted",
                F.col("bucket").alias("threshold"),
                "size",
                "single",
            )
        )
        nearest_threshold = F.col("threshold") + F.when(
            2 * F.col("wanted") >= F.col("size"), 1 << shift
        ).otherwise(0)
        resolved = resolved.union(
            boundaries.filter("single").select(*passthrough_columns, nearest_threshold)
        )
        pending = boundaries.filter("NOT single").drop("size", "single")
        if pending.isEmpty():
            break
        boundary_docs = null_safe_join(
            doc_sizes.withColumn("threshold", bucket),
            pending,
            ["source", "threshold"],
            "semi",
        )
        doc_sizes = materialize(boundary_docs.select("source", "size", "hash"))
    return resolved
