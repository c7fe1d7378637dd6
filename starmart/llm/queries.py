"""Queries that run each operator on a full corpus with production settings and return one row per document or page.

A corpus is a directory with the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each stored at ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import text
from starmart.llm.decontamination import with_benchmark_matches
from starmart.llm.documents import filter_by_id, in_fold
from starmart.llm.html_text import extract_text
from starmart.llm.importance import ImportanceModel, resample
from starmart.llm.language_id import LanguageIdentifier
from starmart.llm.language_model import BloomLanguageModel
from starmart.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from starmart.llm.minhash import MinHashScheme
from starmart.llm.mixing import mix_report
from starmart.llm.near_duplicates import cluster_near_duplicates
from starmart.llm.ngrams import count_ngrams
from starmart.llm.quality_rules import evaluate_documents
from starmart.llm.unigram_model import unigram_scores
from starmart.llm.url_filter import UrlRule, evaluate_urls
from starmart.operators.joins import null_safe_join
from starmart.operators.sizing import repartition_if_small
from starmart.snapshot import Snapshot

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Weights are assigned to sources round-robin. The budget is 150% of all words, with at most two repeats per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return repartition_if_small(Snapshot(spark, sf_dir).read(name))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that quote benchmark items with at most 10% of the words changed, and list the matches."""
    matched = with_benchmark_matches(
        _read_table(spark, sf_dir, "documents"),
        Snapshot(spark, sf_dir).read("benchmark"),
    )
    return matched.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    docs = _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    docs_with_counts = docs.withColumn(
        "n_lines", F.size(text.lines("text")).cast("bigint")
    )
    deduped = apply_bitmaps(docs_with_counts, build_keep_bitmaps(docs), "n_dropped")
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text.null_to_empty("text"), 256).alias("kept_sha256"),
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using ``source`` as the host."""
    evaluated_docs = evaluate_documents(
        _read_table(spark, sf_dir, "documents"), host="source"
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repetitive"])
    ).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_docs.select(
        "doc_id", *metric_cols, base_failed, "kept", "host_failure_rate", "host_blocked"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(_read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict, matching rule and total blocklist term weight for each page's URL."""
    evaluated_pages = evaluate_urls(Snapshot(spark, sf_dir).read("pages"), URL_RULES)
    return evaluated_pages.select(
        "page_id", "host", "path", "rule", "verdict", "term_weight"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 80% of the documents."""
    docs = _read_table(spark, sf_dir, "documents").select(
        "doc_id", in_fold(1, 5).alias("held_out"), "text"
    )
    counts = count_ngrams(docs.filter("NOT held_out"), order=3, packed=True)
    # Join the two models' scores on a digest to avoid shuffling the text.
    docs = docs.withColumn("digest", F.xxhash64("text"))
    join_keys = ["doc_id", "digest"]
    model = BloomLanguageModel.from_counts(counts)
    trigram_scores = (
        model.score(docs, learned=~F.col("held_out"))
        .select(*join_keys, "score")
        .dropDuplicates(join_keys)
    )
    scored = null_safe_join(unigram_scores(docs, counts), trigram_scores, join_keys)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80% Jaccard similarity over four-word shingles."""
    return cluster_near_duplicates(
        _read_table(spark, sf_dir, "documents"), MinHashScheme(shingle_words=4)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = mix_report(
        _read_table(spark, sf_dir, "documents"),
        SOURCE_WEIGHTS,
        [MIX_BUDGET],
        MAX_REPEATS,
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on the labels of 75% of the documents."""
    docs = _read_table(spark, sf_dir, "documents").withColumn("held_out", in_fold(2, 4))
    identifier = LanguageIdentifier.train(docs.filter("NOT held_out"))
    return identifier.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample towards the documents labelled high quality, using their share of the labels as the sampling fraction."""
    docs = _read_table(spark, sf_dir, "documents")
    labels = Snapshot(spark, sf_dir).read("labels")
    model = ImportanceModel.fit(
        filter_by_id(docs, labels.filter("quality = 1"), "semi"), docs
    )
    positive_fraction = labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("int")), F.lit(1.0))
    ).first()[0]
    return resample(docs, model, positive_fraction).select(
        "doc_id", "log_weight", "key", "kept"
    )
