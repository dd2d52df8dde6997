import math
import random
from collections import Counter

import numpy as np
import pytest

from lendmill.llm import bm25, wand
from lendmill.llm.decontamination import drop_contaminated, find_leaks, split_items
from tests.llm.samples import (
    make_corpus,
    make_edge_case_rows,
    make_prose,
    make_sentence,
)
from tests.samples import create_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    ("block_entries", "threshold"), [(1, 6), (4, 0.01), (4, 9), (64, 6)]
)
def test_wand_matches_exhaustive_scoring(monkeypatch, block_entries, threshold):
    monkeypatch.setattr(wand, "_BOUNDS_AT_ONCE", 3000)
    rng = random.Random(9)

    def sample_terms(max_terms: int) -> list[int]:
        return rng.choices(
            range(400), [1 / n for n in range(1, 401)], k=rng.randint(0, max_terms)
        )

    entries = [sample_terms(30) for _ in range(150)]
    queries = [set(sample_terms(60)) for _ in range(80)]
    doc_freq = Counter(t for e in entries for t in set(e))
    avg_length = np.mean(list(map(len, entries)))

    def bm25_weight(term: int, entry: list[int]) -> float:
        idf = math.log(
            1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / avg_length)
        return (
            idf * entry.count(term) * (bm25.K1 + 1) / (entry.count(term) + length_norm)
        )

    scores = [
        (q, e, sum(bm25_weight(term, entry) for term in query & set(entry)))
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    ]
    lengths = np.array(list(map(len, entries)))
    index = bm25.InvertedIndex.of_collection(np.array(sum(entries, [])), lengths, 400)
    pairs = np.array([(q, term) for q, query in enumerate(queries) for term in query])
    hits = wand.BlockMaxIndex(index, block_entries).retrieve(*pairs.T, threshold)
    expected = [hit for hit in scores if hit[2] >= threshold]
    assert len(expected) > 100
    assert_same_rows(list(zip(*(column.tolist() for column in hits))), expected)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(10)
    items = [
        (n, make_prose(rng, 1) + " " + make_sentence(rng, 20), make_sentence(rng, 6))
        for n in range(20)
    ]
    items += [
        (20, make_prose(rng, 60), None),
        (21, "Why?", "So."),
        (22, None, None),
        items[0],
    ]

    def wrap_in_prose(text: str) -> str:
        return f"{make_prose(rng, rng.randint(0, 40))} {text}\n{make_prose(rng, 5)}"

    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited = item_texts[3].split()
    edited[12] = "changed"
    documents = {
        wrap_in_prose(item_texts[0]): [0],
        wrap_in_prose(item_texts[1].upper().replace(" ", " –\n").replace(".", "”!")): [
            1
        ],
        wrap_in_prose(items[2][1]): [2],
        wrap_in_prose(" ".join(edited)): [3],
        make_prose(rng, 3000) + " " + item_texts[5] + " " + item_texts[4]: [4, 5],
        wrap_in_prose(item_texts[20]): [20],
        wrap_in_prose(" ".join(sorted(item_texts[6].split()))): [],
        wrap_in_prose(items[7][2]): [],
        wrap_in_prose(item_texts[21]): [],
    }
    rows = [
        *enumerate(documents),
        *make_edge_case_rows(),
        (None, item_texts[8]),
        (0, "clean under a used id"),
    ]
    return (
        items,
        rows,
        [*documents.values(), *[[]] * len(make_edge_case_rows()), [8], []],
    )


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 3000], ids=["one index", "three indexes"]
)
def test_finds_exactly_the_injected_items(spark, planted, index_bytes):
    items, rows, expected = planted
    leaks_df = find_leaks(
        make_corpus(spark, rows),
        create_dataframe(spark, ITEM_SCHEMA, items),
        index_bytes=index_bytes,
    )
    leaks = {(row.doc_id, row.text): row.leaks for row in leaks_df.collect()}
    assert [[leak.item_id for leak in leaks[row]] for row in rows] == expected
    assert leaks_df.count() == len(rows)
    overlaps = [leaks[rows[n]][0][2:] for n in (0, 2, 5)]
    assert overlaps == [(1, 1), (1, 0), (1, None)] and leaks[rows[0]][0].bm25_share == 1


def test_scores_do_not_depend_on_the_number_of_indexes(spark, planted):
    items, rows, _ = planted
    rows = [*rows, *((100 + n, items[n][1][30:]) for n in range(20))]
    docs, items = make_corpus(spark, rows), create_dataframe(spark, ITEM_SCHEMA, items)
    results = (find_leaks(docs, items, index_bytes=size) for size in (1 << 20, 2000))
    unsharded, sharded = (
        collect_sorted_rows(df.selectExpr("doc_id", "inline(leaks)")) for df in results
    )
    assert any(share < 1 for _, _, share, *_ in unsharded)
    assert_same_rows(sharded, unsharded)


def test_detects_long_quotation_covering_small_fraction_of_item(spark):
    rng = random.Random(22)
    question = make_sentence(rng, 25)
    answer = make_sentence(rng, 400)
    answer_words = answer.split()
    quotations = [
        question,
        *(" ".join(answer_words[start : start + 32]) for start in range(0, 360, 7)),
    ]
    short_fragments = " or ".join(
        " ".join(answer_words[start : start + 24]) for start in range(0, 400, 100)
    )
    texts = [
        f"{make_prose(rng, 9)} {text} {make_prose(rng, 9)}"
        for text in (*quotations, short_fragments)
    ]
    docs = make_corpus(spark, list(enumerate(texts)))
    clean_df = drop_contaminated(
        docs, create_dataframe(spark, ITEM_SCHEMA, [(1, question, answer)])
    )
    assert_same_rows(clean_df.select("doc_id"), [(len(quotations),)])


@pytest.mark.parametrize(("length", "quoted"), [(200, 25), (40, 20), (20, 10)])
def test_detects_minimum_length_leak_at_any_offset_regardless_of_term_weight(
    spark, length, quoted
):
    # Synthetic items: the first has rare words around a span of words shared by all other items.
    common_words = [f"common{n}" for n in range(quoted)]
    item = [f"rare{n}" for n in range(length)]
    item[length // 4 : length // 4 + quoted] = common_words
    items = [
        (0, " ".join(item), None),
        *((n, " ".join(common_words[::-1]), None) for n in range(1, 60)),
    ]
    texts = [
        " ".join(item[start : start + quoted]) for start in range(length - quoted + 1)
    ]
    docs = make_corpus(spark, list(enumerate([" ".join(item[: quoted - 1]), *texts])))
    assert_same_rows(
        drop_contaminated(docs, create_dataframe(spark, ITEM_SCHEMA, items)).select(
            "doc_id"
        ),
        [(0,)],
    )


def test_preserves_clean_rows_and_their_columns(spark, planted):
    items, rows, expected = planted
    docs = make_corpus(spark, rows)
    clean_df = drop_contaminated(docs, create_dataframe(spark, ITEM_SCHEMA, items))
    assert clean_df.columns == docs.columns
    expected_rows = [(*row, "extra") for row, leaks in zip(rows, expected) if not leaks]
    assert_same_rows(clean_df.select("doc_id", "text", "leaks"), expected_rows)


@pytest.mark.parametrize("items", [[], [(1, None, "")], [(None, "a b c d e", "f")]])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some other words")]])
def test_empty_or_unrelated_input_has_no_leaks(spark, rows, items):
    result = find_leaks(
        make_corpus(spark, rows), create_dataframe(spark, ITEM_SCHEMA, items)
    ).collect()
    assert [row.leaks for row in result] == [[]] * len(rows)


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Is it 2.5?\nIt is 2.5. ", "No answer. ", None]
    items = split_items(
        create_dataframe(spark, "item_id long, text string", list(enumerate(texts)))
    )
    assert_same_rows(
        items,
        [
            (0, "One. Is it 2.5?\n", "It is 2.5. "),
            (1, "No answer. ", ""),
            (2, None, None),
        ],
    )
