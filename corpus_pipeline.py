"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input columns.
Every stage accepts null ids and texts, empty and very long texts, duplicate rows, arbitrary extra
columns and empty input; see the underlying operator for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lendmill.llm.corpus import nest_extra_columns, unnested_columns
from lendmill.llm.decontamination import drop_contaminated, split_items
from lendmill.llm.quality import fit_quality_model, score_quality
from lendmill.llm.queries import build_training_sequences
from lendmill.llm.runtime import materialize
from lendmill.llm.simhash import drop_near_duplicates
from lendmill.llm.spans import kept_text
from lendmill.llm.suffix_dedup import find_repeated_bytes
from lendmill.session import new_scratch_path
from lendmill.sources.extract import read_extract


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    training_docs, labels = (
        read_extract(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        nest_extra_columns(docs), fit_quality_model(training_docs, labels)
    )
    return scored.filter("predicted = 1").select(*unnested_columns(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte span that duplicates earlier text, and recompute ``n_chars``.

    A document whose text is removed entirely is kept as an empty document.
    """
    deduped = (
        find_repeated_bytes(nest_extra_columns(docs))
        .withColumn("text", kept_text())
        .select(*unnested_columns(docs))
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(
        docs, split_items(read_extract(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack related documents into 2048-token sequences, one row per chunk."""
    return build_training_sequences(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = read_extract(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
