"""Build a training mix from raw documents: language filtering, line and document dedup, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input schema, whatever its column names and types. No stage truncates long texts, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.language_id import LanguageIdentifier
from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.mixing import mix_documents
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.partial_quotes import drop_partial_quotes
from starmart.llm.queries import MAX_REPEATS, MIX_BUDGET, SOURCE_WEIGHTS
from starmart.llm.text import has_words
from starmart.operators.sizing import repartition_if_small
from starmart.scratch import materialize
from starmart.snapshot import Snapshot

# Minimum fraction of a text's letters that must belong to one known language. Low enough to keep bilingual texts.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, using an identifier trained on the ``lang`` labels.

    Rows are filtered on text only: null and empty texts are dropped, while a null ``lang`` and null or duplicate ids
    are allowed. If there are no training labels, every document containing a letter is kept.
    """
    identifier = LanguageIdentifier.train(docs)
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return identifier.keep_identified(docs, MIN_LANGUAGE_SHARE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, then drop documents with null text or no words left.

    The document with the largest id keeps the line. Rows with the same id (including null) count as one document.
    """
    return (
        drop_repeated_lines(docs)
        .filter(has_words("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% similarity on five-word shingles).

    One row is kept per id. Rows with a null id, or with null or empty text, never match other rows and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item in full, or quote lines from it totalling at least 13 words.

    Partial quotes count because earlier stages may have removed the other lines. Rows are filtered on text only, so
    ids may be null or duplicated. Null and empty texts are kept.
    """
    return drop_partial_quotes(docs, Snapshot(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. ``copy`` numbers the copies of a document.

    A null source is its own group, null and empty texts are dropped, and duplicate rows are sampled together.
    """
    return mix_documents(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for the corpus in ``sf_dir``, materializing each stage as Parquet in the shared folder."""
    docs = Snapshot(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs), sf_dir))
    return docs
