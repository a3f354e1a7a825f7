"""Version history (SCD Type 2) of the values that upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, row_number, struct

from orderloom.plans.mapping import TABLE_MAPPINGS
from orderloom.plans.screening import get_candidates_per_file


def build_value_history(
    feed: DataFrame, existing_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the successive versions of each id in ``table_name``, valid from ``from_file`` until ``until_file``.

    ``existing_df`` holds the values from before the feed, using the feed's column names. They form the first version
    and have a null ``from_file``. The feed is reduced to one row per id and file, so the size of each window
    partition is bounded by the number of files, however many rows the id has.
    """
    table = TABLE_MAPPINGS[table_name]
    incoming_df = get_candidates_per_file(feed, table).selectExpr(
        *table.columns, "file_name AS from_file"
    )
    window = Window.partitionBy(*table.key).orderBy("from_file")
    values = struct(*table.values)
    return (
        existing_df.select(*table.columns)
        .unionByName(incoming_df, allowMissingColumns=True)
        .withColumn("unchanged", values.eqNullSafe(lag(values).over(window)))
        .filter("NOT unchanged")
        .select(
            *table.key,
            row_number().over(window).alias("version_no"),
            *table.values,
            "from_file",
            lead("from_file").over(window).alias("until_file"),
        )
    )
