import numpy as np
import pytest

from starmart.llm.quality_rules import (
    BetaPrior,
    evaluate_documents,
    compute_text_metrics,
)
from tests.llm.corpus import random_text
from tests.support import as_if_large, make_df, get_physical_plan

GOOD = random_text(50, "good")
BAD = random_text(49, "short")
SCHEMA = "doc_id bigint, text string, source string"


def test_fit_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = make_df(
        spark,
        "host_docs bigint, host_failures bigint",
        zip(doc_counts.tolist(), failures.tolist()),
    )
    prior = BetaPrior.fit(hosts)
    assert (prior.mean, prior.docs) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(10, rel=0.15),
    )


def test_blocks_large_host_but_not_small_host_with_same_failure_rate(spark):
    counts_by_host = {f"usual{i}": (18, 2) for i in range(30)} | {
        "large": (100, 200),
        "small": (1, 2),
        None: (1, 50),
    }
    # Every ID is duplicate or null, but each row must still be counted.
    rows = [
        (None if text == BAD else 1, text, host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [GOOD] * n_good + [BAD] * n_bad
    ]
    with as_if_large(spark):
        evaluated = evaluate_documents(make_df(spark, SCHEMA, rows)).collect()
    assert len(evaluated) == len(rows)
    assert {row.host for row in evaluated if row.host_blocked} == {"large"}
    assert {row.host for row in evaluated if row.kept} == set(counts_by_host) - {
        "large"
    }
    assert not any(row.kept and row.failed_rules for row in evaluated)


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    line = random_text(1, "line")
    passage = random_text(25, "passage")
    cases = {
        GOOD: [],
        None: ["too_short"],
        f"{passage} {GOOD} {passage}": [],
        f"{passage} {BAD} {passage}": ["repetitive"],
        f"#####{GOOD}": [],
        f"######{GOOD}": ["symbols"],
        f"{GOOD}\n \n \n" + f"{line}\n" * 3: [],
        f"{GOOD}\n" + f"{line}\n" * 4: ["duplicate_lines"],
    }
    docs = make_df(
        spark, SCHEMA, [(doc_id, text, None) for doc_id, text in enumerate(cases)]
    )
    assert [
        row.failed_rules for row in evaluate_documents(docs).orderBy("doc_id").collect()
    ] == list(cases.values())
    plan = get_physical_plan(compute_text_metrics(docs, "source"))
    assert "Exchange" not in plan and "Python" not in plan
