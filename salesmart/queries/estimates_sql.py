"""DuckDB reference SQL for the only exact query in `estimates`. The others are tested against error bounds."""

from salesmart.queries.common_sql import FEED_CTES

HOT_KEYS = f"""
WITH {FEED_CTES},
ids AS (
    FROM (SELECT customer_id, product_id, order_id FROM typed)
    UNPIVOT (id FOR key_column IN (customer_id, product_id, order_id)))
SELECT key_column, id, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS total_rows
FROM ids GROUP BY key_column, id QUALIFY 100 * estimated_rows >= total_rows"""
