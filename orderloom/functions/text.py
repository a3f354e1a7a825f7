"""Text normalisation for addresses and phone numbers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_and_lowercase(text: Column, form: str) -> Column:
    """Apply Unicode normalisation, for which Spark has no built-in, then lowercase independently of the locale."""

    @pandas_udf("string")
    def normalise_and_lower(values: pd.Series) -> pd.Series:
        return values.str.normalize(form).str.lower()

    return normalise_and_lower(text)


def strip_accents_and_lowercase(text: Column) -> Column:
    return regexp_replace(normalize_and_lowercase(text, "NFKD"), r"\p{M}+", "")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim both ends."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_text(text: Column) -> Column:
    """Normalise text to NFC, lowercase it and collapse whitespace."""
    return collapse_whitespace(normalize_and_lowercase(text, "NFC"))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")
