"""Customer entity resolution: household clustering and duplicate customer detection."""

import unicodedata
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    right,
    sha2,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from lendmill.functions.text import extract_digits, folded
from lendmill.operators.components import connected_components
from lendmill.operators.joins import Lookup, many_to_many_join
from lendmill.operators.partitioning import estimate_task_count
from lendmill.plans.customers import get_current_customers, drop_null_customer_ids
from lendmill.session import checkpoint, checkpoint_with_metrics

# Clustering treats a phone or email shared by more customers than this as a placeholder.
PLACEHOLDER_FREQUENCY_THRESHOLD = 20


class MatchWeight(NamedTuple):
    """Parameters for the match weight, in bits, of a field on which two records agree.

    A value scores ``per_character`` for each character, capped at ``most``. The score is reduced by
    ``per_slip`` for an inexact match and by ``per_doubling`` for each doubling of its frequency
    above two. Frequency is the number of distinct ids per name, or distinct names per contact.
    """

    per_character: float
    most: float
    per_slip: float
    per_doubling: float


MATCH_WEIGHTS = {
    "name": MatchWeight(1, 10, 2, 0.25),
    "phone": MatchWeight(2, 18, 5, 4),
    "email": MatchWeight(1, 20, 5, 4),
    "address": MatchWeight(1, 18, 5, 4),
}
CONTACT_FIELDS = ("phone", "email", "address")
# Digits must match exactly in these fields: a different number is a different contact, not a typo.
FIELDS_WITH_NUMBERS = ("email", "address")
DISAGREEMENT_BITS = -4
MATCH_THRESHOLD_BITS = 17

# Blocks with more profiles than this are split further. Affects performance only, not results.
CROWDED_PROFILES = 32
_BLOCKING_FIELDS = ("name", "contact")

# Maps accented Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii() and plain.islower()
}


def identity_clusters(records: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by a shared phone or email.

    Avoids pairwise comparison by linking each customer to the minimum id that shares the contact.
    The clusters are the connected components of the resulting graph.
    """
    customers = checkpoint(
        get_current_customers(records, "phone_number", "email").select(
            "customer_id",
            extract_digits("phone_number").alias("phone"),
            folded("email").alias("email"),
        )
    )
    contacts = customers.unpivot("customer_id", None, "kind", "contact").filter(
        "contact != ''"
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("first_id"))
        .filter(col("holders").between(2, PLACEHOLDER_FREQUENCY_THRESHOLD))
    )
    edges = Lookup(shared_contacts, ["kind", "contact"]).attach_to(contacts)
    members = _assign_clusters(edges.select("customer_id", "first_id"))
    return customers.join(members, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS cluster_id",
        "coalesce(group_size, 1) AS cluster_size",
    )


def double_entries(records: DataFrame) -> DataFrame:
    """Find customer ids that are likely duplicates of the same person.

    Two records are scored if their names are within one edit. Name, phone, email and address each
    add a weight based on length and rarity when they agree, and a penalty when they disagree. A
    shared household contact, name or placeholder is therefore not enough for a match. Ids that
    differ only in case and spaces always match. All historical records are used, since duplicates
    are rarely kept up to date. See Fellegi and Sunter, "A Theory for Record Linkage" (1969).

    An edit is a single deletion, insertion, substitution or transposition, except that digits in an
    email or address must match exactly. Matching is case-insensitive, and also ignores accents and
    punctuation in names and addresses.

    Returns one row per matched id, with its current name. ``person_id`` is the person's minimum id
    and ``entries`` is their id count. ``matched_on`` lists the fields that agreed in a match, and
    ``name_similarity``, from 0 to 1, compares the name with that of ``person_id``.
    """
    normalized_name = _normalize_text(concat_ws(" ", "first_name", "last_name")).alias(
        "name"
    )
    versions = _with_value_frequencies(
        drop_null_customer_ids(records).select(
            "customer_id",
            normalized_name,
            extract_digits("phone_number").alias("phone"),
            folded("email").alias("email"),
            _normalize_text(col("customer_address")).alias("address"),
        )
    )
    edges = checkpoint(
        _find_same_id_edges(versions).unionByName(_find_fuzzy_match_edges(versions))
    )

    endpoints = edges.select(
        explode(array("one", "other")).alias("customer_id"), "kind"
    )
    matched_fields = endpoints.groupBy("customer_id").agg(
        array_join(sort_array(collect_set("kind")), ",").alias("matched_on")
    )
    customers = get_current_customers(records, "first_name", "last_name").select(
        "*", normalized_name
    )
    members = checkpoint(
        _assign_clusters(edges.drop("kind"))
        .join(matched_fields, "customer_id")
        .join(customers, "customer_id")
    )
    canonical_names = members.filter("customer_id = group_id").selectExpr(
        "group_id", "name AS first_entry"
    )
    max_length = greatest(F.length("name"), F.length("first_entry"), lit(1))
    return (
        Lookup(canonical_names, ["group_id"])
        .attach_to(members)
        .select(
            "customer_id",
            col("group_id").alias("person_id"),
            col("group_size").alias("entries"),
            "first_name",
            "last_name",
            "matched_on",
            (1 - levenshtein("name", "first_entry") / max_length).alias(
                "name_similarity"
            ),
        )
    )


def _with_value_frequencies(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and add ``<field>_holders``, the value's frequency if above two."""
    enriched = versions = checkpoint(versions.distinct())
    for field in MATCH_WEIGHTS:
        frequency = count_distinct("customer_id" if field == "name" else "name")
        value_counts = versions.groupBy(field).agg(frequency.alias(f"{field}_holders"))
        enriched = Lookup(
            value_counts.filter(f"{field}_holders > 2"), [field]
        ).attach_to(enriched, "left")
    return enriched


def _find_same_id_edges(versions: DataFrame) -> DataFrame:
    """Link ids ``one`` and ``other`` that differ only in case and spaces, per matching ``kind``."""
    keyed = versions.select(folded("customer_id").alias("key"), struct("*").alias("a"))
    variant_counts = keyed.groupBy("key").agg(
        count_distinct("a.customer_id").alias("spellings")
    )
    keys_with_variants = Lookup(
        variant_counts.filter("spellings > 1").select("key"), ["key"]
    )
    return (
        _generate_candidate_pairs(keys_with_variants.attach_to(keyed))
        .filter("a.customer_id < b.customer_id")
        .select(
            col("a.customer_id").alias("one"),
            col("b.customer_id").alias("other"),
            explode(array_append(_matching_contacts(), "id")).alias("kind"),
        )
    )


def _find_fuzzy_match_edges(versions: DataFrame) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all matched ids, per matching ``kind``.

    Versions that differ only by id form one *profile*, which is scored once. Ids that share a
    matched profile are linked to its minimum id rather than pairwise.
    """
    profile_columns = [name for name in versions.columns if name != "customer_id"]
    hashed_versions = versions.withColumn(
        "profile", unhex(sha2(to_json(struct(*MATCH_WEIGHTS)), 256))
    )
    profiles = checkpoint(
        hashed_versions.groupBy("profile", *profile_columns)
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    self_pairs = profiles.filter("first_id != last_id").selectExpr(
        "number AS a", "number AS b"
    )
    pairs = _candidates(profiles).union(self_pairs)
    for side in ("a", "b"):
        profile_structs = profiles.select("number", struct("*").alias(side))
        pairs = (
            pairs.withColumnRenamed(side, "number")
            .join(profile_structs, "number")
            .drop("number")
        )
    matches = (
        pairs.filter("least(a.first_id, b.first_id) != greatest(a.last_id, b.last_id)")
        .filter(
            _field_matches("name")
            & (sum(map(_bits, MATCH_WEIGHTS)) >= MATCH_THRESHOLD_BITS)
        )
        .select(
            array("a.profile", "b.profile").alias("profiles"),
            col("a.first_id").alias("one"),
            col("b.first_id").alias("other"),
            explode(_matching_contacts()).alias("kind"),
        )
    )
    matches = checkpoint(matches)
    endpoints = matches.selectExpr(
        "stack(2, profiles[0], one, profiles[1], other) AS (profile, one)", "kind"
    )
    profile_members = hashed_versions.selectExpr("profile", "customer_id AS other")
    intra_profile_edges = Lookup(endpoints.distinct(), ["profile"]).attach_to(
        profile_members
    )
    return (
        matches.drop("profiles")
        .unionByName(intra_profile_edges.drop("profile"))
        .filter("one != other")
    )


def _candidates(profiles: DataFrame) -> DataFrame:
    """Return candidate pairs of profile numbers ``a`` and ``b``, a superset of the matching pairs.

    Profiles are first blocked by contact type and any digits that must match exactly. An oversized
    block is split on each half of the contact, so one of the new keys is unaffected wherever the
    edit falls. The other half, which contains the edit, is split recursively, followed by the name,
    until the block is small or its profiles no longer differ. No block is dropped for being too
    large. See Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins"
    (2011).

    The remaining name and contact substrings are compared in the join that generates the pairs, so
    pairs that only share a blocking key are never shuffled.
    """

    def build_initial_block(kind: str) -> Column:
        key = xxhash64(
            lit(kind), extract_digits(kind) if kind in FIELDS_WITH_NUMBERS else lit("")
        )
        return struct(
            key.alias("key"),
            when(_can_be_strongest_contact(kind), col(kind)).alias("contact"),
        )

    keyed = profiles.select(
        "number",
        when(col("first_id") == col("last_id"), xxhash64("first_id")).alias("only_id"),
        "name",
        inline(array(*map(build_initial_block, CONTACT_FIELDS))),
        *(lit(None).cast("int").alias(f"{field}_span") for field in _BLOCKING_FIELDS),
    ).filter("name != '' AND contact != ''")

    levels, row_counts = [], Counter()
    while True:
        keyed, metrics = checkpoint_with_metrics(
            Lookup(_find_oversized_blocks(keyed), ["key"]).attach_to(keyed, "left"),
            few="count_if(step IS NULL)",
            alike="count_if(step = 'pair')",
            left=f"count_if(step IN {_BLOCKING_FIELDS})",
        )
        levels.append(keyed)
        row_counts.update(metrics)
        if not metrics["left"]:
            break
        keyed = keyed.filter(col("step").isin(*_BLOCKING_FIELDS))
        for field in _BLOCKING_FIELDS:
            keyed = _block_by_halves(_block_by_length_and_chars(keyed, field), field)
        keyed = keyed.drop("step")

    all_blocks = reduce(DataFrame.unionByName, levels)
    small_blocks = all_blocks.filter("step IS NULL").select(
        "key", "number", *_BLOCKING_FIELDS
    )
    small_blocks = small_blocks.repartition(
        estimate_task_count(small_blocks, row_counts["few"]), "key"
    ).hint("merge")
    joins = [small_blocks.alias("a").join(small_blocks.alias("b"), "key")]
    if row_counts["alike"]:
        unsplittable_blocks = all_blocks.filter("step = 'pair'").select(
            "key", struct("number", *_BLOCKING_FIELDS).alias("a")
        )
        joins.append(_generate_candidate_pairs(unsplittable_blocks))

    is_candidate = col("a.number") < col("b.number")
    for field in _BLOCKING_FIELDS:
        is_candidate &= _is_within_one_edit(col(f"a.{field}"), col(f"b.{field}"))
    pairs = (
        joined.filter(is_candidate).selectExpr("a.number AS a", "b.number AS b")
        for joined in joins
    )
    return reduce(DataFrame.union, pairs).distinct()


def _find_oversized_blocks(keyed: DataFrame) -> DataFrame:
    """Return each oversized block's key and next ``step``: a field to split on, "pair" or "skip".

    A block is skipped if its profiles all belong to one id, or all share another block as well.
    """
    is_redundant = (count("only_id") == count("*")) & (
        F.min("only_id") == F.max("only_id")
    )
    split_steps = []
    for field in reversed(_BLOCKING_FIELDS):
        remainder_hash = F.hash(field)
        span = col(f"{field}_span")
        # Values that are all longer than the span also share the block for their own length.
        is_redundant |= bool_and(F.length(field) > span)
        is_splittable = bool_and(span.isNull() | (span > 1))
        split_steps.append(
            when(
                is_splittable & (F.min(remainder_hash) != F.max(remainder_hash)), field
            )
        )
    step = coalesce(when(is_redundant, "skip"), *split_steps, lit("pair"))
    blocks = keyed.groupBy("key").agg(
        when(count("*") > CROWDED_PROFILES, step).alias("step")
    )
    return blocks.filter("step IS NOT NULL")


def _can_be_strongest_contact(kind: str) -> Column:
    """Check whether a contact can score enough bits to be the highest-weighted one in a match."""
    weights = MATCH_WEIGHTS[kind]
    frequency = greatest(f"{kind}_holders", lit(2))
    required_bits = (MATCH_THRESHOLD_BITS - MATCH_WEIGHTS["name"].most) / len(
        CONTACT_FIELDS
    )
    return weights.most - log2(frequency / 2) * weights.per_doubling >= required_bits


def _block_by_length_and_chars(keyed: DataFrame, field: str) -> DataFrame:
    """Block values by *span* (the length of the shorter value in a pair) and by sorted characters.

    Sorted characters are invariant under transposition, however far apart the swapped characters
    are. Applied only the first time a value is split.
    """
    value = col(field)
    length = F.length(field)
    span = col(f"{field}_span")
    sub_blocks = array(
        _build_sub_block("span", length, value, length),
        _build_sub_block("span", length - 1, value, length - 1),
        _build_sub_block("characters", sort_array(split(value, "")), lit(""), lit(0)),
    )
    return _explode_sub_blocks(keyed, field, span.isNull(), sub_blocks)


def _block_by_halves(keyed: DataFrame, field: str) -> DataFrame:
    """Block on each half of a value marked for splitting, keeping the other as the remainder."""
    value, span = col(field), col(f"{field}_span")
    head_len = shiftright(span, 1)
    tail_len = span - head_len
    sub_blocks = array(
        _build_sub_block(
            "head", left(value, head_len), substr(value, head_len + 1), tail_len
        ),
        _build_sub_block(
            "tail",
            right(value, tail_len),
            left(value, F.length(value) - tail_len),
            head_len,
        ),
    )
    return _explode_sub_blocks(keyed, field, span > 1, sub_blocks)


def _build_sub_block(
    label: str, key_part: Column, remainder: Column, span: Column
) -> Column:
    key = xxhash64("key", lit(label), key_part)
    return struct(key.alias("key"), remainder.alias("rest"), span.alias("span"))


def _explode_sub_blocks(
    keyed: DataFrame, field: str, condition: Column, sub_blocks: Column
) -> DataFrame:
    unsplit = array(_build_sub_block("whole", lit(0), col(field), col(f"{field}_span")))
    sub_blocks = when((col("step") == field) & condition, sub_blocks).otherwise(unsplit)
    sub_block = col("branch")
    updated_columns = {
        "key": sub_block["key"],
        field: sub_block["rest"],
        f"{field}_span": sub_block["span"],
    }
    return (
        keyed.withColumn("branch", explode(sub_blocks))
        .withColumns(updated_columns)
        .drop("branch")
    )


def _generate_candidate_pairs(keyed: DataFrame) -> DataFrame:
    """Self-join on ``key`` to produce all pairs (``a``, ``b``) of the values in column ``a``."""
    keyed = checkpoint(keyed)
    return many_to_many_join(keyed, keyed.withColumnRenamed("a", "b"), ["key"]).select(
        "a", "b"
    )


def _matching_contacts() -> Column:
    return array_compact(
        array(*(when(_field_matches(kind), kind) for kind in CONTACT_FIELDS))
    )


def _field_matches(field: str) -> Column:
    """Check whether the field's values in both versions are non-empty and within one edit."""
    a, b = col(f"a.{field}"), col(f"b.{field}")
    is_similar = _is_within_one_edit(a, b)
    if field in FIELDS_WITH_NUMBERS:
        is_similar &= extract_digits(a) == extract_digits(b)
    return coalesce((a != "") & (b != "") & is_similar, lit(False))


def _is_within_one_edit(a: Column, b: Column) -> Column:
    same_characters = sort_array(split(a, "")) == sort_array(split(b, ""))
    # With a threshold, Levenshtein distance runs in linear time.
    is_single_edit = (levenshtein(a, b, 2) > 0) & (
        (levenshtein(a, b, 1) > 0) | same_characters
    )
    return (a == b) | is_single_edit


def _bits(field: str) -> Column:
    """Return a field's match weight in bits: negative on a mismatch, 0 if a value is missing."""
    a = col(f"a.{field}")
    b = col(f"b.{field}")
    weights = MATCH_WEIGHTS[field]
    frequency = greatest(f"a.{field}_holders", f"b.{field}_holders", lit(2))
    bits = (
        least(
            greatest(F.length(a), F.length(b)) * weights.per_character,
            lit(weights.most),
        )
        - (a != b).cast("int") * weights.per_slip
        - log2(frequency / 2) * weights.per_doubling
    )
    agreement_bits = when(_field_matches(field), greatest(bits, lit(0)))
    return agreement_bits.when((a != "") & (b != ""), DISAGREEMENT_BITS).otherwise(0)


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents and remove non-alphanumeric characters."""
    unaccented = translate(
        lower(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")


def _assign_clusters(edges: DataFrame) -> DataFrame:
    """Return each linked customer with the minimum id and size of their connected component."""
    non_roots = connected_components(edges).toDF("customer_id", "group_id")
    cluster_sizes = non_roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    size_lookup = Lookup(cluster_sizes, ["group_id"])
    roots = size_lookup.rows.withColumn("customer_id", col("group_id"))
    return size_lookup.attach_to(non_roots).unionByName(roots)
