import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmill.llm.arrays import bounded_slices, pack_varints, unpack_varints
from lendmill.llm.groups import label_components
from tests.llm.samples import make_texts

quick_settings = settings(max_examples=60, deadline=None, database=None)


@quick_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    packed, offsets = pack_varints(np.array(values, np.int64))
    assert unpack_varints(packed).tolist() == values
    midpoint = len(values) // 2
    assert unpack_varints(packed[offsets[midpoint] :]).tolist() == values[midpoint:]


@quick_settings
@given(st.lists(st.integers(0, 9)))
def test_slices_cover_all_items_and_only_single_item_slices_exceed_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in bounded_slices(np.array(sizes, int), 6)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 6 or len(batch) == 1 for batch in batches)


@quick_settings
@given(
    st.lists(
        st.none() | st.binary() | st.text(" \t\n\x0b\x0c\r\x1c\x85ab").map(str.encode)
    )
)
def test_words_are_split_on_ascii_whitespace(texts):
    words = make_texts(texts).words()
    tokens = words.vocabulary.take(words.ids).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [(text or b"").split() for text in texts]


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_connected_components_are_labelled_by_min_node(edges):
    components = {node: {node} for node in range(20)}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    actual = label_components(20, *np.array(edges, int).reshape(-1, 2).T)
    assert actual.tolist() == [min(components[node]) for node in range(20)]
