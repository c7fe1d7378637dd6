import math
from collections import Counter

import numpy as np
import pytest

from starmart.llm.importance import ImportanceModel, resample
from tests.llm.corpus import column_by_id, documents
from tests.support import make_df


def test_weights_equal_target_to_raw_likelihood_ratio(spark):
    target = ["good"] * 300 + ["bad"] * 100
    model = ImportanceModel.fit(
        documents(spark, target), documents(spark, target + ["bad"] * 600), buckets=64
    )
    counts = [(300, 300), (100, 700)]
    good_weight, bad_weight = (
        math.log((n_target / ((n_raw + 1) / 1064) + 64) / 464)
        for n_target, n_raw in counts
    )
    weights = column_by_id(
        model.weigh(documents(spark, ["GOOD", "bad", "", None])), "log_weight"
    )
    assert weights == pytest.approx([good_weight, bad_weight, 0, 0])
    assert good_weight > 0 > bad_weight


def test_documents_are_sampled_in_proportion_to_weight(spark):
    # One word yields one feature and two words yield three, so the document weights are 2 and 8.
    model = ImportanceModel(np.full(8, math.log(2)))
    docs = documents(spark, ["one", "two words"] * 20_000)
    sample = resample(docs, model, 0.05).filter("kept").collect()
    smaller_sample = resample(docs.repartition(3), model, 0.02).filter("kept").collect()
    assert len(sample) == 2000
    assert sum(row.doc_id % 2 for row in sample) / len(sample) == pytest.approx(
        0.8, abs=0.03
    )
    assert set(smaller_sample) == {row for row in sample if row.draw <= 800}


def test_tied_rows_are_sampled_individually_and_blank_rows_rank_last(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(None, "same")] * 4 + [(1, None), (2, " ")],
    )
    resampled = resample(docs, ImportanceModel.fit(docs.limit(0), docs), 0.5).collect()
    assert Counter(
        (row.doc_id, row.log_weight, row.kept) for row in resampled
    ) == Counter(
        {(None, 0, True): 3, (None, 0, False): 1, (1, 0, False): 1, (2, 0, False): 1}
    )
