"""Small test corpora. All texts, pages and benchmark items here are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendmill.llm.text import Texts
from tests.samples import create_dataframe

SYLLABLES = [
    "ba",
    "do",
    "fen",
    "gri",
    "ka",
    "lu",
    "mé",
    "nor",
    "ost",
    "pi",
    "ru",
    "sa",
    "tz",
    "ü",
]

# Column names and aliases that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block content count doc doc_key end found ids key label later leaks node predicted rank"
    " removed_spans row score shard start text_key topic training a.b"
).split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_sentence(rng: random.Random, num_words: int | None = None) -> str:
    return " ".join(words(rng, num_words or rng.randint(2, 14))).capitalize() + "."


def make_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(make_sentence(rng) for _ in range(num_sentences))


def make_texts(texts: Sequence[str | bytes | None]) -> Texts:
    return Texts.of(pa.array(texts, pa.binary()))


def make_corpus(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of (id, text) rows, plus columns with conflicting names."""
    docs = create_dataframe(spark, "doc_id long, text string", list(rows))
    return with_conflicting_columns(docs.repartition(partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Null, empty, blank, foreign and very long texts, a repeated row, and a row without an id."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "Ein",
        "ÉCOLE x\x00y 日本語。😀",
        make_prose(rng, 3000),
    ]
    duplicate_row = (first_id - 1, make_prose(rng, 8))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, make_prose(rng, 8)),
    ]
