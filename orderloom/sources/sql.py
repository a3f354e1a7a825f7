"""The feed CTE (DuckDB dialect) used by the SQL statements in the other packages."""

from orderloom.schema import FEED_COLUMNS, feed_columns_of_type

DATA_COLUMNS = ", ".join(FEED_COLUMNS)

_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name in feed_columns_of_type("double")
)

FEED = f"feed AS (SELECT * REPLACE ({_WITHOUT_NAN}) FROM order_feed)"
