import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.batches import Words, chunk_slices
from starmart.llm.documents import filter_by_id
from tests.llm.corpus import split_lowercase_words
from tests.support import as_if_large, make_df, get_physical_plan, to_normalized_rows

TEXTS = st.lists(
    st.none() | st.text("aBÉ🙂 \t\n\x0b\x0c\r\x00\x1c\x85\xa0"), min_size=1
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_chunked_tokenization_preserves_all_words(texts, chunk_bytes):
    column, actual = pa.array(texts, pa.string()), []
    for row_slice in chunk_slices(column, chunk_bytes):
        words = Words.split(column[row_slice])
        actual += pa.LargeListArray.from_arrays(
            words.offsets, words.vocabulary.take(words.codes)
        ).to_pylist()
    assert actual == [split_lowercase_words(text) for text in texts]


def test_filter_by_id_skips_broadcast_above_threshold(spark):
    docs = make_df(spark, "doc_id bigint", [(1,), (2,), (2,), (3,), (None,)])
    with as_if_large(spark):
        unmatched_df = filter_by_id(
            docs, docs.filter("doc_id IS DISTINCT FROM 2"), "anti", max_broadcast_ids=1
        )
        assert "Broadcast" not in get_physical_plan(unmatched_df)
        assert to_normalized_rows(unmatched_df) == [(2,), (2,), (None,)]
