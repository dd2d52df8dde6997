"""Near-duplicate document detection with SimHash.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (STOC 2002), and Manku et
al., "Detecting Near-Duplicates for Web Crawling" (WWW 2007).
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from lendmill.llm.corpus import IDENTITY_COLUMNS, identity_columns, text_bytes
from lendmill.llm.groups import with_component_id
from lendmill.llm.hamming import BITS, find_hamming_pairs
from lendmill.llm.runtime import settle, make_text_udf
from lendmill.llm.text import Texts
from lendmill.operators.dedup import earliest_per_key
from lendmill.operators.joins import Lookup

SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles, including
    duplicates. ASCII letters are lowercased, and words are split on ASCII whitespace. A text with
    fewer than ``shingle_words`` words is one shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and group ``component_id`` of each row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and the search is exact.
    Each group is a connected component, identified by its smallest ``doc_id``. Fingerprints are
    deduplicated before the search, so each is searched once however many documents share it.

    Null and blank texts have fingerprint zero and are matched like any other. Long texts are not
    truncated. Duplicate rows are preserved, and empty input gives empty output. Rows with a null id
    are grouped but never supply the group id, so a group of only such rows has a null id. Other
    columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with null ids sorting last. Ties are broken by
    text hash, and duplicate rows are reduced to one.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance).select(
        "component", *IDENTITY_COLUMNS
    )
    canonical_keys = earliest_per_key(grouped, ["component"], IDENTITY_COLUMNS)
    keyed_docs = docs.select(*identity_columns(), struct("*").alias("row"))
    deduped = keyed_docs.join(
        canonical_keys, list(IDENTITY_COLUMNS), "left_semi"
    ).dropDuplicates(list(IDENTITY_COLUMNS))
    return deduped.select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's identity columns, id, fingerprint (as ``node``) and component labels."""

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [fingerprint(text, shingle_words) for text in Texts.of(texts)]

    node = make_text_udf(compute_fingerprints, "long")(text_bytes())
    hashed_docs = settle(
        docs.select(*identity_columns(), col("doc_id").cast("long"), node.alias("node"))
    )
    min_doc_id = F.min("doc_id").alias("first_id")
    doc_count = count("*").alias("copies")
    nodes = settle(hashed_docs.groupBy("node").agg(min_doc_id, doc_count))
    edges = find_hamming_pairs(nodes.selectExpr("node AS fingerprint"), max_distance)

    # Most documents are singletons. Leave them out of the lookup; they default to their own group.
    grouped = with_component_id(nodes, edges).filter(
        "copies > 1 OR component != node OR component_id IS DISTINCT FROM first_id"
    )
    labelled = Lookup(grouped.drop("first_id", "copies"), ["node"]).attach_to(
        hashed_docs, "left"
    )
    defaults = {"component": "node", "component_id": "doc_id"}
    return labelled.withColumns(
        {label: coalesce(label, defaults[label]) for label in defaults}
    )
