"""DuckDB SQL that computes the expected results of the queries in `files`.

For the restaged order lines, see `steps_sql.LOADABLE_LINES`.
"""

from salesmart.queries.common_sql import (
    FEED_CTES,
    LINE_VALUES,
    STAGED_CTES,
    SUMMARY_AMOUNTS,
    SUMMARY_COLUMNS,
    cast_to_double,
    daily_summary_sql,
)

FEED_TEXT = (
    "SELECT nullif(COLUMNS(* EXCLUDE (source_path)), ''), source_path FROM order_feed"
)

COMPACTED_FEED = cast_to_double(
    f"WITH {FEED_CTES} SELECT order_item_id, {LINE_VALUES}, order_date AS dt FROM current_lines",
    "unit_price",
)

STAGED_LINES = "SELECT * FROM staged_order_items"

STAGED_SUMMARIES = cast_to_double(
    f"WITH {STAGED_CTES} SELECT {SUMMARY_COLUMNS}, dt FROM ({daily_summary_sql('loadable', 'dt,')})",
    SUMMARY_AMOUNTS,
)
