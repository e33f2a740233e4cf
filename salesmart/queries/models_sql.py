"""Expected results for price elasticity, the only model expressible in DuckDB SQL.

The other models are tested against NumPy or evaluated on holdout sales.
"""

PRICE_ELASTICITY = """
WITH points AS (
    SELECT product_category, ln(quantity) AS y,
           ln((unit_price::DECIMAL(28,4) * 10000)::BIGINT / (list_price::DECIMAL(28,4) * 10000)::BIGINT) AS x
    FROM fact_order_items JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND list_price > 0
      AND 2 * unit_price::DECIMAL(28,4) BETWEEN list_price AND 3 * list_price::DECIMAL(28,4))
SELECT product_category, count(*) AS line_count,
       CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) END AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) ** 2 END AS r_squared
FROM points GROUP BY product_category"""
