"""Filter pages by URL: first by allow and block rules on host and path, then by weighted blocklist terms."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import text
from starmart.llm.documents import unique_column_name

# A URL is rejected when the total weight of its distinct terms reaches this value: one strict term or two soft terms.
REJECTION_THRESHOLD = 1.0
STRICT, SOFT = 1.0, 0.5

# Terms used almost exclusively by adult, gambling, drug-selling and piracy sites.
STRICT_TERMS = """
    porn porno xxx hentai milf camgirl camgirls sexcam
    casino casinos sportsbook
    viagra cialis levitra
    warez keygen
""".split()

# Terms that are common on such sites but harmless on their own.
SOFT_TERMS = """
    adult sex sexy nude naked erotic escort escorts webcam dating hookup
    bet bets betting gambling poker roulette blackjack slots jackpot lottery odds bonus spins win
    pills pharmacy meds steroids
    torrent crack cracked serial nulled
    free cheap replica payday loans
""".split()

VOCABULARY = dict.fromkeys(STRICT_TERMS, STRICT) | dict.fromkeys(SOFT_TERMS, SOFT)

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Mapping[str, float] = VOCABULARY,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``terms``, ``term_weight`` and ``verdict`` to rows with a ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path
    from there to the next ``?`` or ``#``. The longest matching rule sets the verdict, ``allow`` or ``block``; ties go
    to the longer host, then to ``block``. If no rule matches, a URL is blocked when the ``vocabulary`` weights of its
    distinct ``terms`` sum to at least 1. Terms match case-insensitively anywhere in the percent-decoded URL, provided
    they are delimited by non-letters or camel case boundaries.

    Rows are evaluated independently, with no length limit and no shuffle. A null URL, or one without ``://``, has an
    empty host and path; a null URL has no terms and is allowed. Duplicate rows are preserved, and empty input produces
    empty output. Existing columns with the output names are overwritten, and all others pass through.
    """
    url = text.null_to_empty("url")
    terms_col = unique_column_name(pages, "found")
    rule_col = unique_column_name(pages, "fitting")
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != "block"),
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in rules_by_priority
    ]
    term_verdict = F.when(
        F.col(terms_col).weight >= REJECTION_THRESHOLD, "block"
    ).otherwise("allow")
    return (
        pages.withColumns(
            {
                "host": text.ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)),
                "path": F.regexp_extract(url, HOST_AND_PATH, 2),
                terms_col: _find_terms(F.make_valid_utf8(url), vocabulary),
            }
        )
        .withColumn(
            rule_col, F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
        )
        .withColumns(
            {
                "rule": F.col(rule_col)[0],
                "terms": F.col(terms_col).terms,
                "term_weight": F.col(terms_col).weight,
                "verdict": F.coalesce(F.col(rule_col)[1], term_verdict),
            }
        )
        .drop(terms_col, rule_col)
    )


def _find_terms(url: Column, vocabulary: Mapping[str, float]) -> Column:
    """Return the distinct ``terms`` in a URL and their total ``weight``, using one Aho-Corasick automaton per task."""
    weights = {term.lower(): weight for term, weight in vocabulary.items() if term}
    result_type = pa.struct({"terms": pa.list_(pa.string()), "weight": pa.float64()})

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(raw_url: str) -> tuple[list[str], float]:
            decoded = unquote(raw_url)
            padded = f" {decoded} {CAMEL_CASE_BOUNDARY.sub(' ', decoded)} ".lower()
            hits = automaton.iter(padded) if weights else ()
            terms = {
                term
                for end, term in hits
                if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
            }
            return sorted(terms), round(sum(map(weights.get, terms)), 9)

        for urls in batches:
            yield pa.array(map(match_terms, urls.to_pylist()), result_type)

    return F.arrow_udf(search_batches, "terms array<string>, weight double")(url)
