import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendmill.llm import tokenizing
from lendmill.llm.bm25 import InvertedIndex
from lendmill.llm.packing import greedy_order, pack_documents
from lendmill.llm.tokenizing import Encoding, tokenizer_path
from tests.llm.samples import make_corpus, make_edge_case_rows, make_prose, make_texts
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return Encoding(tokenizer_path("word_bpe_49k.json"), 1, wordwise=True)


def reference_token_ids(encoding: Encoding, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(encoding.path)
    encoded_texts = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoded.ids, encoding.end_id] for encoded in encoded_texts]


def test_wordwise_encoding_matches_full_text_encoding(encoding, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    rng = random.Random(6)
    fragments = [
        *"aZ09.,;:!?'-<|> \n\t\x00\x1c\x85 ́ΣİÉ日😀",
        "'s",
        "n't",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(2000)),
    ]
    for _ in range(2):
        ids, offsets = encoding.encode(make_texts(texts))
        wordwise_ids = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert wordwise_ids == reference_token_ids(encoding, texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_without_gaps(spark, name):
    encoding = Encoding(tokenizer_path(name), 1, wordwise=name.startswith("word"))
    rng = random.Random(7)
    texts = [make_prose(rng, rng.randint(1, 30)) for _ in range(80)] + [
        make_prose(rng, 5)
    ] * 40
    rows = [*enumerate(texts), *dict.fromkeys(make_edge_case_rows())]
    chunks = pack_documents(
        make_corpus(spark, rows), encoding, 256, shard_tokens=20_000
    ).collect()

    documents = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(documents[chunk.doc_id])
        documents[chunk.doc_id] += np.frombuffer(
            chunk.token_ids, "<u4", chunk.length
        ).tolist()
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    expected = reference_token_ids(encoding, [text for _, text in rows])
    assert documents == {row[0]: ids for row, ids in zip(rows, expected)}
    assert all(chunk.doc_tokens == len(documents[chunk.doc_id]) for chunk in chunks)

    seq_lengths = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, seq_length = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        seq_lengths.append(seq_length)
    assert (
        max(seq_lengths) == 256
        and sum(seq_length < 256 for seq_length in seq_lengths)
        <= sum(seq_lengths) / 20_000 + 1
    )


def test_groups_documents_by_topic_regardless_of_partitioning(spark, encoding):
    rng = random.Random(8)
    topics = [
        "oak elm ash pine birch",
        "red blue green pink grey",
        "one two six ten nine",
    ]
    rows = [
        (n, " the ".join(rng.choices(topics[n % 3].split(), k=12))) for n in range(90)
    ]
    packed = [
        collect_sorted_rows(pack_documents(make_corpus(spark, rows, n), encoding, 100))
        for n in (1, 5)
    ]
    assert packed[0] == packed[1]
    sequence_topics = {
        (sequence, doc_id % 3) for doc_id, *_, sequence, _, _ in packed[0]
    }
    is_mixed = [
        count > 1
        for count in Counter(sequence for sequence, _ in sequence_topics).values()
    ]
    assert len(is_mixed) == 22 and sum(is_mixed) <= 3


def test_finds_neighbour_sharing_only_low_weight_seed_tokens(spark, encoding):
    # Synthetic texts: most tokens in the seed document appear in no other document.
    seed_text = (
        " ".join(map(str, range(60)))
        + " "
        + make_prose(random.Random(9), 10)
        + " oak elm"
    )
    rows = [(0, seed_text), *((n, "red blue") for n in range(1, 6)), (6, "oak elm")]
    chunks = (
        pack_documents(make_corpus(spark, rows), encoding).orderBy("offset").collect()
    )
    assert [chunk.doc_id for chunk in chunks] == [0, 6, 1, 2, 3, 4, 5]


def test_scores_sum_all_postings_for_common_and_rare_terms():
    rng = np.random.default_rng(10)
    lengths = rng.integers(0, 40, 200)
    index = InvertedIndex.of_collection(
        rng.zipf(1.3, lengths.sum()) % 300, lengths, 300
    )
    posting_terms = np.arange(300).repeat(np.diff(index.offsets))
    for query in (np.arange(1, 3), np.arange(250, 300), np.arange(0, 300, 2)):
        expected = np.bincount(
            index.entry, index.weight * np.isin(posting_terms, query), 200
        )
        assert index.scores(query) == pytest.approx(expected)


def test_overflow_seeds_next_window_and_exact_fit_picks_new_seed():
    scores_by_seed = {0: [0, 1, 5, 9, 2, 0], 2: [9, 0, 0, 9, 1, 3], 1: [0] * 6}
    lengths = np.array([4, 1, 8, 3, 1, 5])
    order = greedy_order(
        lengths, 10, lambda seed: np.array(scores_by_seed[seed], float)
    )
    assert order == [0, 3, 2, 5, 1, 4]


@pytest.mark.parametrize("count", [0, 3], ids=["no rows", "a repeated row"])
def test_every_row_is_packed(spark, encoding, count):
    chunks = pack_documents(make_corpus(spark, [(7, None)] * count), encoding).collect()
    assert sorted(chunk.offset for chunk in chunks) == list(range(count))
