"""Transform accepted feed rows into the new contents of a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    raise_error,
    struct,
    when,
)

from orderloom.functions.rows import all_not_null
from orderloom.operators.ids import with_surrogate_ids
from orderloom.operators.joins import salted_join, prefilter_by_keys
from orderloom.operators.merge import get_unmatched_rows, update_matching
from orderloom.operators.reduce import get_first_per_key, get_last_per_key
from orderloom.operators.running import with_row_numbers
from orderloom.plans.mapping import TableMapping
from orderloom.schema import LINEAGE_COLUMNS, POSITION_COLUMNS, TABLES
from orderloom.workspace import materialize


def build_new_dictionary_entries(
    df: DataFrame, name: str, stored: DataFrame, last_id: int
) -> DataFrame:
    """Assign ids to values, from any column, missing from a dictionary. Skip nulls, which no lookup could match."""
    id_column, text_column = TABLES[name].columns
    values = df.select(explode(array(*df.columns)).alias(text_column))
    new_values = get_unmatched_rows(
        values.filter(all_not_null([text_column])).distinct(), stored, [text_column]
    )
    return with_surrogate_ids(new_values, id_column, last_id, [text_column]).select(
        id_column, text_column
    )


def build_id_lookup(dictionary: DataFrame) -> DataFrame:
    """Return one row per non-null dictionary value, keeping the smallest id among duplicates."""
    id_column, text_column = dictionary.columns
    return (
        dictionary.filter(all_not_null([text_column]))
        .groupBy(text_column)
        .agg(F.min(id_column).alias(id_column))
    )


def get_latest_rows(accepted: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return the latest accepted row for each key, with the target table's column names and lineage columns."""
    return to_table_schema(get_last_per_key(accepted, mapping.key), mapping)


def get_rows_to_write(accepted: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return the latest row for each key. Rows with a null in their key are all kept, without deduplication."""
    if not mapping.optional_key:
        return get_latest_rows(accepted, mapping)
    keyed = accepted.withColumn(
        "_alone", when(~all_not_null(mapping.optional_key), struct(*POSITION_COLUMNS))
    )
    return to_table_schema(
        get_last_per_key(keyed, [*mapping.key, "_alone"]).drop("_alone"), mapping
    )


def with_dictionary_ids(
    accepted: DataFrame, mapping: TableMapping, dictionary: DataFrame, source: DataFrame
) -> DataFrame:
    """Replace the lookup value with its id. The dictionary must contain every value in the rows' ``source``."""
    lookup = mapping.lookup
    entries = build_id_lookup(
        prefilter_by_keys(
            dictionary.toDF(lookup.id_column, lookup.text), source.select(lookup.text)
        )
    )
    joined = salted_join(
        accepted, entries, lookup.text, spread_by=list(POSITION_COLUMNS)
    )
    missing_entry_error = raise_error(
        f"an entry of {lookup.dictionary} was renamed during the run; restart it"
    )
    return joined.withColumn(
        lookup.id_column, coalesce(lookup.id_column, missing_entry_error)
    ).drop(lookup.text)


def merge_by_natural_key(
    stored: DataFrame,
    accepted: DataFrame,
    mapping: TableMapping,
    assign_ids: Callable[[DataFrame], DataFrame],
    only_newer: bool = False,
    nulls_match: bool = False,
    hot_key_source: DataFrame | None = None,
) -> DataFrame:
    """Upsert into a table with surrogate ids: stored rows keep theirs, new rows get theirs from ``assign_ids``.

    As with a SQL unique constraint, a key containing a null never matches, so its row is inserted once per
    file it appears in. With ``nulls_match``, such keys are upserted like any other. ``hot_key_source`` is the
    table that ``stored`` was filtered from, where hot keys are cheaper to detect.

    The deduplication shuffle is reused by both joins with the stored rows. Numeric columns are cast to their
    wider types only after the last shuffle.
    """
    key = mapping.table_key
    id_column = mapping.table.id_column
    dtypes = stored.dtypes
    renamed = _rename_to_table_columns(accepted, mapping)
    has_complete_key = all_not_null(key)
    if nulls_match:
        # Struct equality compares fields null-safely.
        key_struct = struct(*key)
        stored = stored.withColumn("_key", key_struct)
        incoming = renamed.withColumn("_key", key_struct).drop(*key)
        incoming = get_last_per_key(incoming, ["_key"], list(LINEAGE_COLUMNS))
        updated = update_matching(stored, incoming, ["_key"], id_column, only_newer)
        inserted = (
            get_unmatched_rows(incoming, stored, ["_key"])
            .select("*", "_key.*")
            .drop("_key")
        )
    else:
        incoming = get_last_per_key(
            renamed.filter(has_complete_key), key, list(LINEAGE_COLUMNS)
        )
        updated = update_matching(
            stored, incoming, key, id_column, only_newer, hot_key_source
        )
        inserted = get_unmatched_rows(incoming, stored, key)
        if mapping.optional_key:
            inserted = inserted.unionByName(renamed.filter(~has_complete_key))

    columns = [col(name).cast(dtype) for name, dtype in dtypes]
    return updated.select(*columns).unionByName(assign_ids(inserted).select(*columns))


def assign_line_ids_in_arrival_order(
    feed: DataFrame, stored_lines: DataFrame
) -> DataFrame:
    """Assign an id to each (order, product) pair in the feed, as a single database sequence would.

    Existing pairs keep their id. New pairs get consecutive ids after the maximum stored id, in order of first
    appearance. A load doesn't need that ordering and uses the cheaper ``with_surrogate_ids``.
    """
    key = ["order_id", "item_id"]
    last_id = stored_lines.agg(F.max("order_item_id")).first()[0] or 0
    stored_ids = stored_lines.groupBy(*key).agg(
        F.min("order_item_id").alias("order_item_id")
    )
    first_rows = get_first_per_key(
        feed.filter(all_not_null(key)).select(*key, *POSITION_COLUMNS), key
    )
    pairs = materialize(first_rows.join(stored_ids, key, "left"))
    existing = pairs.filter("order_item_id IS NOT NULL").selectExpr(
        *key, "order_item_id", "false AS is_new"
    )
    new = with_row_numbers(
        pairs.filter("order_item_id IS NULL"), [], list(POSITION_COLUMNS), "place"
    )
    return existing.unionByName(
        new.selectExpr(*key, f"{last_id}L + place AS order_item_id", "true AS is_new")
    )


def to_table_schema(df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Rename and cast accepted rows to the target table's schema, using their feed position as lineage."""
    dtypes = mapping.table.columns
    integer_casts = {
        rule.column: col(rule.column).cast(dtypes[rule.column])
        for rule in mapping.numbers
    }
    return _rename_to_table_columns(
        df.withColumns(integer_casts) if integer_casts else df, mapping
    )


def _rename_to_table_columns(df: DataFrame, mapping: TableMapping) -> DataFrame:
    return df.withColumnsRenamed(
        {**mapping.renamed, **dict(zip(POSITION_COLUMNS, LINEAGE_COLUMNS))}
    )
