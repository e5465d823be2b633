-- One row per product, one column per attribute, measurements parsed.
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS dt_insert FROM silver_products_typed
