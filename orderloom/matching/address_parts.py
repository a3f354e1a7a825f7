"""Parse addresses into their identifying words and numbers, removing delivery notes.

Each address is split into segments on semicolons, dashes, quotes and brackets, and each segment is classified
separately. Segments that name a street or unit are always kept. Any other segment is dropped only if its words are more
typical of notes than of addresses, so a standalone town name is kept too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    get,
    length,
    levenshtein,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from orderloom.functions.text import strip_accents_and_lowercase
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize

# Street and named-building types in English and Russian addresses, mapped to their abbreviations.
STREET_TYPES = {
    "avenue": ("av", "ave"),
    "boulevard": ("blvd",),
    "cottage": ("cott",),
    "lane": ("ln",),
    "passage": ("pass", "psg", "psge"),
    "road": ("rd",),
    "row": (),
    "square": ("sq",),
    "street": ("st", "str"),
    "tower": ("twr",),
    "бульвар": ("бр", "бул"),
    "переулок": ("пер",),
    "проезд": ("пр", "прд"),
    "проспект": ("просп", "прт"),
    "тракт": ("тр", "трт"),
    "тупик": ("туп",),
    "улица": ("ул",),
    "усадьба": ("ус",),
}

# Unit designators, which precede the number of a unit within a property, mapped to their abbreviations and synonyms.
UNIT_WORDS = {
    "block": (),
    "building": ("bldg",),
    "flat": ("apartment", "apt", "fl", "flt"),
    "unit": (),
    "квартира": ("кв",),
    "корпус": ("корп",),
    "помещение": ("пом",),
}

# Words that, followed by a number, describe how to reach an address but don't identify it.
ACCESS_WORDS = ("entrance", "floor", "подъезд", "этаж")

# Keywords that flag even a short segment as a delivery note.
NOTE_WORDS = (
    *(
        "bell",
        "call",
        "code",
        "dog",
        "door",
        "floor",
        "gate",
        "intercom",
        "knock",
        "leave",
        "lift",
        "ring",
    ),
    *("вход", "домофон", "звонить", "код", "оставить", "позвонить", "этаж"),
)

# A number may have a single-letter suffix, as in house 12a.
NUMBER_PATTERN = r"\d+(?:\p{L}(?!\p{L}))?"
POSTCODE_PATTERN = r"^\d{5,6}$"
# A word indicates a note if its ratio of note occurrences to address occurrences exceeds this threshold.
NOTE_ODDS = 10


def with_address_parts(addresses: DataFrame) -> DataFrame:
    """Add ``words``, with abbreviations expanded, and ``numbers``: house numbers followed by unit numbers."""
    segments = materialize(_split_segments(addresses))
    by_address = segments.join(
        _find_note_segments(segments), ["address_id", "place"], "left_anti"
    ).groupBy("address_id")
    tokenized = by_address.agg(
        expr(
            "flatten(array_sort(collect_list(struct(place, tokens))).tokens) AS tokens"
        )
    )
    parts = addresses.join(tokenized, "address_id").withColumn(
        "tokens", _strip_access_details(col("tokens"))
    )
    words = F.filter("tokens", lambda token: ~_is_number(token))
    return parts.withColumns({"words": words, "numbers": _numbers(col("tokens"))}).drop(
        "tokens"
    )


def _split_segments(addresses: DataFrame) -> DataFrame:
    """Return one row per segment, with ``tokens`` and the exclusive flags ``names_door`` and ``looks_like_note``."""
    expansions = {
        abbrev: word
        for word, abbrevs in (STREET_TYPES | UNIT_WORDS).items()
        for abbrev in abbrevs
    }
    expansion_map = map_from_arrays(
        lit(list(expansions)), lit(list(expansions.values()))
    )
    raw_segments = split(
        strip_accents_and_lowercase(col("address")), r"""[;"“”«»()\[\]]|\s[-–—]\s"""
    )
    tokens = regexp_extract_all(
        regexp_replace("text", r"-(?=\p{L})", ""), lit(rf"{NUMBER_PATTERN}|\p{{L}}+"), 0
    )
    segments = addresses.select(
        "address_id", posexplode(raw_segments).alias("place", "text")
    ).withColumn(
        "tokens",
        transform(
            tokens, lambda token: coalesce(try_element_at(expansion_map, token), token)
        ),
    )

    def has_any(words: Iterable[str]) -> Column:
        return arrays_overlap("tokens", lit(list(words)))

    is_numbered = array_join("tokens", " ").rlike(
        rf"(?:^| )(?:{'|'.join(STREET_TYPES | UNIT_WORDS)}) \d"
    )
    is_address = is_numbered | (
        has_any(STREET_TYPES)
        & (col("text").contains(",") | ~has_any(NOTE_WORDS + ACCESS_WORDS))
    )
    is_phrase = size(F.filter("tokens", lambda token: ~_is_number(token))) >= 3
    return segments.select(
        "address_id",
        "place",
        "tokens",
        is_address.alias("names_door"),
        (
            ~is_address
            & (has_any(NOTE_WORDS) | (is_phrase & ~exists("tokens", _is_number)))
        ).alias("looks_like_note"),
    )


def _find_note_segments(segments: DataFrame) -> DataFrame:
    """Return segments with more note words than address words, unless removing them would leave no words."""
    occurrences = segments.withColumn("word", explode(array_distinct("tokens"))).filter(
        ~_is_number(col("word"))
    )
    word_scores = occurrences.groupBy("word").agg(
        expr(
            f"sign(count_if(looks_like_note) - {NOTE_ODDS} * count_if(names_door)) AS leaning"
        )
    )
    classified = (
        salted_join(
            occurrences, materialize(word_scores), "word", spread_by="address_id"
        )
        .groupBy("address_id", "place")
        .agg(expr("sum(leaning) > 0 AND NOT bool_or(names_door) AS is_note"))
    )
    flagged = classified.selectExpr(
        "*", "NOT bool_and(is_note) OVER (PARTITION BY address_id) AS has_other_words"
    )
    return flagged.filter("is_note AND has_other_words")


def _strip_access_details(tokens: Column) -> Column:
    """Remove entrance and floor tokens, and the postcode if both town and street are present."""
    name_count = size(
        F.filter(
            tokens,
            lambda token: ~_is_number(token) & ~token.isin(*STREET_TYPES, *UNIT_WORDS),
        )
    )

    def should_drop(token: Column, index: Column) -> Column:
        previous = get(tokens, index - 1)
        following = get(tokens, index + 1)
        is_access = (token.isin(*ACCESS_WORDS) & _is_number(following)) | (
            previous.isin(*ACCESS_WORDS) & _is_number(token)
        )
        is_postcode = token.rlike(POSTCODE_PATTERN) & (
            previous.isNull() | ~previous.isin(*STREET_TYPES, *UNIT_WORDS)
        )
        has_house = exists(
            tokens,
            lambda other: other.isin(*STREET_TYPES)
            | (_is_number(other) & (other != token)),
        )
        return coalesce(
            is_access | (is_postcode & (name_count >= 2) & has_house), lit(False)
        )

    return F.filter(tokens, lambda token, index: ~should_drop(token, index))


def _numbers(tokens: Column) -> Column:
    """Concatenate house numbers, then unit numbers: those that follow a unit designator, allowing for typos."""

    def follows_unit_word(index: Column) -> Column:
        previous = get(tokens, index - 1)

        def is_fuzzy_match(word: Column) -> Column:
            sorted_letters = [array_sort(split(text, "")) for text in (previous, word)]
            is_anagram = (length(previous) == length(word)) & (
                sorted_letters[0] == sorted_letters[1]
            )
            return levenshtein(previous, word) <= length(word) / 2 - when(
                is_anagram, 0
            ).otherwise(0.5)

        is_unit_word = previous.isin(*UNIT_WORDS) | exists(
            lit(list(UNIT_WORDS)), is_fuzzy_match
        )
        return coalesce(~previous.isin(*STREET_TYPES) & is_unit_word, lit(False))

    house_numbers = F.filter(
        tokens, lambda token, index: _is_number(token) & ~follows_unit_word(index)
    )
    unit_numbers = F.filter(
        tokens, lambda token, index: _is_number(token) & follows_unit_word(index)
    )
    return array_join(concat(house_numbers, unit_numbers), " ")


def _is_number(token: Column) -> Column:
    return token.rlike(r"^\d")
