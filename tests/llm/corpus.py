"""Synthetic texts and edge-case corpora for the tests."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

TABLES = ("documents", "pages", "benchmark", "labels")

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    held_out score key size hash host path kept copy weight n_lines matches row words bucket threshold repeats
    id_0 row_0 bitmap_0 share_0 matches_0 prediction_0 found_0 _salt _right_source
""".split()

BOILERPLATE = "This made-up notice stands in many documents."
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(TO_LOWER))


def random_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a text of ``num_words`` random words, nearly all of them distinct."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 7))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def read_rows(corpus_dir: Path, table: str) -> list[dict]:
    return pq.read_table(corpus_dir / f"{table}.parquet").to_pylist()


def write_edge_case_corpus(source: Path, target: Path) -> None:
    """Copy a corpus, adding edge-case rows, a map column and extra columns with conflicting names."""
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in TABLES}
    item = tables["benchmark"]["text"][0].as_py()
    long_text = random_text(30_000, "long")
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "12 34 !?",
            "One",
            "one",
            "two words",
            "a\x00b\u00a0c\x1cd",
        ),
        *(
            "again " * 500,
            "x" * 100_000,
            long_text,
            f"{replace_words(long_text, [7, 29_000])} {item}",
        ),
        *(
            f"{BOILERPLATE}\n{BOILERPLATE}\nshort",
            f"\t{BOILERPLATE.upper()}\r\n",
            BOILERPLATE,
        ),
        *("日本語の文章です 🙂", "Ж" * 30),
        *(f"{start}clair, a line of twenty code points or more" for start in "ÉÉéé"),
    ]
    urls = [
        None,
        "",
        "a/casino",
        "HTTP://WWW.Example.COM/en/x",
        "x://net/fr/?a",
        "http://a.com",
        "a://É#://b/",
    ]
    extra_rows = {
        "documents": [
            {
                "doc_id": 10_000 + i if i % 2 else -i - 1,
                "text": text,
                "source": (None, "src0", "É")[i % 3],
            }
            for i, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": -i - 1, "url": url, "html": (None, "", "<p>x")[i % 3]}
            for i, url in enumerate(urls)
        ],
        "benchmark": [
            {},
            {"item_id": -1, "text": ""},
            {"item_id": -2, "text": "?!"},
            {"item_id": 0, "text": item},
        ],
        "labels": [
            {"doc_id": -1, "quality": 1},
            {"doc_id": 10_001},
            {"doc_id": 99_999, "quality": 0},
        ],
    }
    for name, table in tables.items():
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.array(["mine"] * len(table)))
        tags = pa.array(
            [{"crawl": "first"}] * len(table), pa.map_(pa.string(), pa.string())
        )
        pq.write_table(
            table.append_column("meta.tags", tags), target / f"{name}.parquet"
        )


def write_empty_corpus(source: Path, target: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
