"""Cluster addresses by delivery point, allowing for typos, abbreviations and delivery notes.

1. Normalize each address to a *form*: its numbers and its sorted words (see ``address_parts``).
2. Treat a word that is much rarer than a similar word as a possible misspelling of it. Two streets that are both
   common are not merged, however similar their names are.
3. Generate candidate addresses for each form: its original spelling and its corrections. Assign the form to the best
   candidate that it shares with another form. There is no pairwise comparison of forms, so the cost is linear, with
   or without house numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    shiftright,
    size,
    struct,
    xxhash64,
)

from orderloom.matching.address_parts import (
    UNIT_WORDS,
    STREET_TYPES,
    with_address_parts,
)
from orderloom.matching.spellings import with_order_counts
from orderloom.matching.typos import find_similar_words
from orderloom.operators.graphs import resolve_chains
from orderloom.operators.joins import salted_join, split_by_ids
from orderloom.workspace import materialize

# A word seen at n delivery points may be a misspelling of one seen at DOMINANCE_RATIO * (n - 1) or more.
DOMINANCE_RATIO = 6
# The assumed fraction of a word's delivery points at which it appears with one specific typo.
ERROR_ODDS = 0.01


def cluster_addresses(addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each non-null address with its cluster's canonical address id (``place_id``) and ``place_size``."""
    normalized = materialize(
        with_order_counts(
            with_normalized_forms(addresses.filter("address IS NOT NULL")), orders
        )
    )
    candidates = materialize(generate_candidate_addresses(normalized, shared_only=True))
    corrections = resolve_chains(_select_best_corrections(candidates)).selectExpr(
        "start AS form", "end"
    )
    members = salted_join(normalized, corrections, "form", spread_by="address_id")
    members = materialize(members.withColumn("door", coalesce("end", "form")))
    clusters = members.groupBy("door").agg(
        expr(
            "min_by(address_id, (form != door, -order_count, length(address), address_id)) AS place_id"
        ),
        count("*").alias("place_size"),
    )
    return salted_join(members, clusters, "door", spread_by="address_id").select(
        "address_id", "address", "place_id", "place_size", "order_count"
    )


def with_normalized_forms(addresses: DataFrame) -> DataFrame:
    """Add ``form``. Addresses that differ only in spacing share the tokenization with the most known keywords."""
    parts = materialize(
        with_address_parts(addresses).withColumn("letters", array_join("words", ""))
    )
    keyword_count = size(array_intersect("words", lit([*STREET_TYPES, *UNIT_WORDS])))
    best_words = max_by("words", struct(keyword_count, -size("words"), "words"))
    join_keys = ["numbers", "letters"]
    forms = parts.groupBy(*join_keys).agg(
        struct("numbers", array_sort(best_words).alias("words")).alias("form")
    )
    return salted_join(parts, forms, join_keys, spread_by="address_id").select(
        *addresses.columns, "form"
    )


def generate_candidate_addresses(
    addresses: DataFrame, shared_only: bool = False
) -> DataFrame:
    """Return the candidate addresses (``door``) for each ``form``. Less likely candidates have a higher ``cost``.

    Besides the original spelling, candidates are built by varying one word over all its candidate spellings, including
    itself, while the other words take either their most likely or their trusted (``firm``) spelling. A form
    ``is_certain`` if it is its own only candidate. With ``shared_only``, most candidates that no other form shares are
    pruned by hash before they are built.
    """
    forms = materialize(
        addresses.groupBy("form").agg(expr("count(*) + sum(order_count) AS uses"))
    )
    words = forms.selectExpr("*", "posexplode(form.words) AS (place, word)")
    corrections = _rank_word_candidates(words)
    word_hash = xxhash64("word").alias("word_hash")
    possible_typos, _ = split_by_ids(
        words.select("*", word_hash), corrections.select(word_hash)
    )
    by_form = salted_join(
        possible_typos, corrections, "word", "inner", spread_by="form", keys_from=words
    ).groupBy("form")
    options = by_form.agg(
        expr(
            "map_from_entries(collect_list(struct(place, struct(readings, firm)))) AS found"
        )
    )
    fallback = "struct(0D AS cost, word AS word, true AS is_firm)"
    fields = f"coalesce(found[at].readings, array({fallback})) AS readings, coalesce(found[at].firm, {fallback}) AS firm"
    options = options.selectExpr(
        "form",
        f"transform(form.words, (word, at) -> struct(at AS place, {fields})) AS options",
    )
    options = materialize(options)
    most_likely = "transform(options, option -> option.readings[0])"
    variants = (
        options.selectExpr(
            "*", f"explode(array_distinct(array(options.firm, {most_likely}))) AS base"
        )
        .withColumn("base_hash", _address_hash("base.word"))
        .selectExpr(
            "form",
            "base",
            "base_hash",
            "inline(filter(options, option -> size(option.readings) > 1))",
        )
        .selectExpr(
            "form", "base", "base_hash", "place", "explode(readings) AS reading"
        )
        .withColumn(
            "door_hash",
            col("base_hash")
            - _additive_hash(expr("base[place].word"))
            + _additive_hash("reading.word"),
        )
    )
    originals = forms.select("form", _address_hash("form.words").alias("door_hash"))
    if shared_only:
        hash_counts = (
            variants.select("door_hash")
            .union(originals.select("door_hash"))
            .groupBy("door_hash")
            .count()
        )
        shared_hashes = materialize(hash_counts.filter("count > 1").select("door_hash"))
        variants, originals = (
            split_by_ids(df, shared_hashes)[0] for df in (variants, originals)
        )
    corrected = (
        variants.selectExpr(
            "form",
            "transform(base, (other, at) -> IF(at = place, reading, other)) AS chosen",
        )
        .selectExpr(
            "form",
            "struct(form.numbers, array_sort(chosen.word) AS words) AS door",
            "aggregate(chosen.cost, 0D, (total, cost) -> total + cost) AS cost",
        )
        .withColumn("is_certain", lit(False))
    )
    ambiguous = options.selectExpr(
        "form", "form AS door", "0D AS cost", "false AS is_certain"
    )
    originals = originals.selectExpr(
        "form", "form AS door", "0D AS cost", "true AS is_certain"
    )
    candidates = (
        corrected.unionByName(ambiguous).unionByName(originals).groupBy("form", "door")
    )
    return candidates.agg(
        F.min("cost").alias("cost"), bool_and("is_certain").alias("is_certain")
    )


def _address_hash(words_column: str) -> Column:
    """Sum the hashes of the form's numbers and the given words, so replacing a word is an incremental update."""
    return aggregate(
        words_column,
        _additive_hash("form.numbers"),
        lambda acc, word: acc + _additive_hash(word),
    )


def _additive_hash(text: Column | str) -> Column:
    """Return a 44-bit hash, so that a million values can be summed without overflow."""
    return shiftright(xxhash64(text), 20)


def _rank_word_candidates(words: DataFrame) -> DataFrame:
    """Rank the candidate spellings (``readings``) of each possible typo, most likely first and the word itself last.

    ``firm`` is the first candidate with no corrections of its own, falling back to the word itself. A word is only
    corrected to a higher-ranked word, which prevents cycles. Among spellings of a rare name, the one with the most
    similar words ranks highest.
    """
    address_key = "IF(form.numbers = '', xxhash64(form.words), xxhash64(form.numbers))"
    word_counts = materialize(
        words.groupBy("word").agg(
            expr(f"count(DISTINCT {address_key}) AS doors"), F.sum("uses").alias("uses")
        )
    )
    # The threshold keeps all neighbours of words seen at one delivery point. Neighbour counts only break ties
    # between such words.
    pairs = materialize(
        find_similar_words(
            word_counts, weight="doors", least_weight=f"{DOMINANCE_RATIO} * (doors - 1)"
        )
    )
    rank_key = struct(
        col("word").isin(*STREET_TYPES, *UNIT_WORDS).alias("known"),
        "doors",
        "uses",
        "count",
        "word",
    )
    vocabulary = word_counts.join(pairs.groupBy("word").count(), "word", "left")
    vocabulary = materialize(vocabulary.select("word", rank_key.alias("own")))
    corrections = materialize(
        salted_join(
            pairs, vocabulary.toDF("other", "better"), "other", spread_by="word"
        )
        .join(vocabulary, "word")
        .filter("NOT own.known AND better > own")
        .selectExpr(
            "word", "other", f"-ln(better.doors * pow({ERROR_ODDS}, errors)) AS cost"
        )
    )
    possible_typos = corrections.selectExpr(
        "word AS other", "true AS doubted"
    ).distinct()
    ranked = (
        salted_join(corrections, possible_typos, "other", spread_by="word")
        .groupBy("word")
        .agg(
            expr(
                "array_sort(collect_list(struct(cost, other AS word, doubted IS NULL AS is_firm))) AS readings"
            )
        )
    )
    candidates = ranked.selectExpr(
        "word",
        "readings || array(struct(0D AS cost, word, true AS is_firm)) AS readings",
    )
    return materialize(
        candidates.selectExpr(
            "*", "filter(readings, reading -> reading.is_firm)[0] AS firm"
        )
    )


def _select_best_corrections(candidates: DataFrame) -> DataFrame:
    """Select each ambiguous form's lowest-cost certain candidate, falling back to the one shared by the most forms."""
    votes = candidates.groupBy("door").agg(
        count("*").alias("votes"), bool_or("is_certain").alias("is_certain")
    )
    corrections = candidates.filter("door != form").drop("is_certain")
    shared_corrections = salted_join(
        corrections, votes.filter("votes > 1"), "door", "inner", spread_by="form"
    )
    sort_key = "(NOT is_certain, IF(is_certain, 0, -votes), cost, door)"
    return shared_corrections.groupBy("form").agg(
        expr(f"min_by(door, {sort_key}) AS correction")
    )
