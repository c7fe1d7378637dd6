from collections import Counter

from starmart.llm.mixing import hash_thresholds, mix_report
from tests.support import as_if_large, make_df, to_normalized_rows


def test_thresholds_are_refined_to_separate_adjacent_hashes(spark):
    start = 5 << 50
    sizes_df = make_df(
        spark,
        "source string, size bigint, hash bigint",
        [(None, 10, start + i) for i in range(100)],
    )
    targets = [
        (None, 1.0, 0.0),
        (None, 2.0, 254.0),
        (None, 3.0, 255.0),
        (None, 4.0, 999.0),
    ]
    thresholds = hash_thresholds(
        sizes_df, make_df(spark, "source string, budget double, wanted double", targets)
    )
    assert to_normalized_rows(thresholds.select("budget", "threshold")) == [
        (1, 0),
        (2, start + 25),
        (3, start + 26),
        (4, start + 100),
    ]


def test_mixes_for_increasing_budgets_are_nested_and_meet_targets(spark):
    sources = ["hot"] * 6000 + ["small"] * 500 + ["unwanted"] * 500 + [None] * 2996
    rows = [(i, "word " * 10, source) for i, source in enumerate(sources)]
    rows += [(None, "same " * 10, None)] * 4 + [(-1, None, "blank"), (-2, " ", "hot")]
    weights = {"hot": 1, "small": 2, None: 1, "blank": 5, "absent": 9}
    docs = make_df(spark, "doc_id bigint, text string, source string", rows)
    with as_if_large(spark):
        report = mix_report(docs, weights, [0.1, 0.5, 9], max_repeats=2.5).collect()

    targets = {
        0.1: {"hot": 2500, "small": 5000, None: 2500},
        0.5: {"hot": 18_750, "small": 12_500, None: 18_750},
        9: {"hot": 150_000, "small": 12_500, None: 75_000},
    }
    sampled_sizes, copies = Counter(), {}
    for row in report:
        assert row.target == targets[row.budget].get(row.source, 0)
        sampled_sizes[row.budget, row.source] += row.taken
        assert copies.setdefault((row.doc_id, row.budget), row.copies) == row.copies
    assert len(report) == 3 * len(rows)
    assert all(
        abs(n - targets[b].get(source, 0)) <= (5 if source else 20)
        for (b, source), n in sampled_sizes.items()
    )
    assert all(
        copies[i, 0.1] <= copies[i, 0.5] <= copies[i, 9] <= 3 for i, _, _ in rows
    )
