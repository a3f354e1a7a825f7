"""Find vocabulary words within an edit distance of two, using blocking keys to avoid an all-pairs comparison."""

from __future__ import annotations

import os
from itertools import starmap
from operator import eq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    levenshtein,
    lit,
    pandas_udf,
    sort_array,
    split,
    substring,
    when,
    xxhash64,
)

from orderloom.operators.joins import many_to_many_join
from orderloom.operators.sizing import get_shuffle_partitions
from orderloom.workspace import materialize

MAX_EDIT_DISTANCE = 2
# Minimum word lengths at which one and two edits are allowed.
ONE_ERROR_FROM, TWO_ERRORS_FROM = 3, 5
# Words of at least this length are indexed by three segments, and shorter words by their deletion variants.
MIN_SEGMENTED_LENGTH = 20
# Deletion key metadata: the number of deleted letters, then the position and code point of each.
DELETION_COLUMNS = ("cuts", "gap1", "letter1", "gap2", "letter2")


def find_similar_words(
    words: DataFrame, weight: str = "0", least_weight: str = "0"
) -> DataFrame:
    """Pair each ``word`` with every ``other`` word it may be a misspelling of, with the edit distance in ``errors``.

    An edit is an insertion, deletion, substitution or adjacent transposition. The other word's ``weight`` must be at
    least this word's ``least_weight``; both are SQL expressions over ``words``.
    """
    word = col("word")
    other = col("other")
    length = F.length("word")
    max_distance = when(F.length(other) < TWO_ERRORS_FROM, 1).otherwise(
        MAX_EDIT_DISTANCE
    )
    offsets = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    weight_columns = expr(weight).alias("weight"), expr(least_weight).alias("least")
    words = words.select(
        "word", *weight_columns, F.hash(_sorted_letters(word)).alias("letters")
    )
    words = words.repartition(get_shuffle_partitions(words), "word")
    probes = _deletion_keys(
        words.where(length < MIN_SEGMENTED_LENGTH + MAX_EDIT_DISTANCE)
    ).unionByName(
        words.where(length >= MIN_SEGMENTED_LENGTH - MAX_EDIT_DISTANCE).withColumn(
            "key", explode(_split_into_thirds(word, offsets))
        ),
        allowMissingColumns=True,
    )
    index = _deletion_keys(
        words.where(length.between(ONE_ERROR_FROM, MIN_SEGMENTED_LENGTH - 1))
    ).unionByName(
        words.where(length >= MIN_SEGMENTED_LENGTH).withColumn(
            "key", explode(_split_into_thirds(word, [0]))
        ),
        allowMissingColumns=True,
    )
    probes = materialize(probes.drop("weight"))
    index = index.drop("least").withColumnRenamed("word", "other")
    index = materialize(
        index.withColumnsRenamed(
            {name: f"other_{name}" for name in ("letters", *DELETION_COLUMNS)}
        )
    )
    is_candidate = when(
        isnull("cuts"), _may_be_within_distance(word, other, max_distance)
    ).otherwise(_deletions_within_distance())
    pairs = (
        many_to_many_join(probes, index, "key", left_id="word", right_id="other")
        .where((col("weight") >= col("least")) & is_candidate & (word != other))
        .select("word", "other", expr("letters = other_letters AS same_letters"))
        .distinct()
        .withColumn("edits", levenshtein(word, other))
    )
    # Levenshtein distance is correct unless a transposition may be involved, so pass only those pairs to the UDF.
    needs_udf = expr(f"edits > {MAX_EDIT_DISTANCE} OR same_letters")
    distance = coalesce(
        edit_distance(when(needs_udf, word), when(needs_udf, other)), "edits"
    )
    return pairs.select("word", "other", distance.alias("errors")).where(
        col("errors") <= max_distance
    )


def edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance between two different words, capped at 3.

    An adjacent transposition counts as one edit, whereas Spark's ``levenshtein`` counts it as two.
    """

    def apply_single_edits(a: str, b: str) -> list[tuple[str, str]]:
        """Return the remaining suffixes of both words after each possible edit at their first mismatch."""
        prefix_length = len(os.path.commonprefix([a, b]))
        a, b = a[prefix_length:], b[prefix_length:]
        return [
            (a[1:], b),
            (a, b[1:]),
            (a[1:], b[1:]),
            (a[1::-1] + a[2:], b),
            (a, b[1::-1] + b[2:]),
        ]

    def count_edits(a: str, b: str) -> int:
        after_one_edit = apply_single_edits(a, b)
        if any(starmap(eq, after_one_edit)):
            return 1
        return (
            2
            if any(
                any(starmap(eq, apply_single_edits(*pair))) for pair in after_one_edit
            )
            else 3
        )

    @pandas_udf("int")
    def edit_distance_udf(words: pd.Series, others: pd.Series) -> pd.Series:
        non_null = words.dropna()
        return pd.Series(
            list(map(count_edits, non_null, others[non_null.index])),
            non_null.index,
            "Int32",
        ).reindex(words.index)

    # Marked non-deterministic only so that a filter on the result doesn't make Spark evaluate the UDF twice.
    return edit_distance_udf.asNondeterministic()(left, right)


def _may_be_within_distance(
    left: Column, right: Column, max_distance: Column
) -> Column:
    """Check whether two words differ and could be within ``max_distance``, as a prefilter for the Python UDF.

    A transposition costs two Levenshtein edits on the words and none on their sorted letters. Any other edit costs one
    on the words and at most two on the sorted letters.
    """
    edits = levenshtein(left, right, 2 * MAX_EDIT_DISTANCE)
    sorted_letters = map(_sorted_letters, (left, right))
    return (
        (edits > 0)
        & (edits <= 2 * max_distance)
        & (levenshtein(*sorted_letters) <= 2 * (2 * max_distance - edits))
    )


def _deletions_within_distance() -> Column:
    """Check whether the deletions that give two words the same key amount to at most two edits.

    Each deletion is one edit, but one from each word count as a single edit if they form a substitution or
    transposition.
    """

    def is_single_edit(left_index: int, right_index: int) -> str:
        position_diff = f"abs(gap{left_index} - other_gap{right_index})"
        return f"({position_diff} = 0 OR {position_diff} = 1 AND letter{left_index} = other_letter{right_index})"

    return expr(f"""CASE cuts + other_cuts
        WHEN 4 THEN {is_single_edit(1, 1)} AND {is_single_edit(2, 2)} OR {is_single_edit(1, 2)} AND {is_single_edit(2, 1)}
        WHEN 3 THEN {is_single_edit(1, 1)} OR {is_single_edit(1, 2)} OR {is_single_edit(2, 1)}
        ELSE true
    END""")


def _deletion_keys(words: DataFrame) -> DataFrame:
    """Generate a blocking ``key`` for each deletion of up to two letters. The alphabet size bounds the block size."""
    # Deleting at the position past the last letter is a no-op.
    second_deletion_start = (
        f"IF(length(word) < {TWO_ERRORS_FROM}, beyond, least(cut1 + 1, beyond))"
    )
    return (
        words.selectExpr("*", "length(word) + 1 AS beyond")
        .selectExpr("*", "explode(sequence(1, beyond)) AS cut1")
        .selectExpr("*", f"explode(sequence({second_deletion_start}, beyond)) AS cut2")
        .selectExpr(
            *words.columns,
            "xxhash64(overlay(overlay(word, '', cut2, 1), '', cut1, 1)) AS key",
            "int(cut1 < beyond) + int(cut2 < beyond) AS cuts",
            "nullif(cut1, beyond) AS gap1",
            "ascii(substring(word, cut1, 1)) AS letter1",
            "nullif(cut2, beyond) - 1 AS gap2",
            "ascii(substring(word, cut2, 1)) AS letter2",
        )
    )


def _split_into_thirds(word: Column, offsets: range | list[int]) -> Column:
    """Return blocking keys for three segments of ``word``, separated by one letter each.

    Any two edits leave at least one segment intact, shifted by at most two positions.
    """
    keys = []
    for length_diff in offsets:
        stride = floor((F.length(word) + length_diff + 1) / 3).cast("int")
        for segment in range(3):
            starts = (
                greatest(segment * stride + offset, lit(0)) + 1 for offset in offsets
            )
            keys += [
                concat(lit(str(segment)), substring(word, start, stride - 1))
                for start in starts
            ]
    return array_distinct(array(*map(xxhash64, keys)))


def _sorted_letters(word: Column) -> Column:
    return array_join(sort_array(split(word, "")), "")
