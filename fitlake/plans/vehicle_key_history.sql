-- Manufacturer versions of each vehicle key across sync runs.
, per_run AS (
    SELECT lote, ano, complemento, codigo_fabricante, marca, modelo, fabricante FROM (
        SELECT *, row_number() OVER (PARTITION BY lote, ano, complemento, codigo_fabricante, marca, modelo
            ORDER BY coletado_em DESC, fabricante DESC NULLS LAST) AS rn
        FROM vehicle_tokens
    ) WHERE rn = 1
),
flagged AS (
    SELECT *, CASE WHEN lag(lote) OVER k IS NULL OR fabricante IS DISTINCT FROM lag(fabricante) OVER k THEN 1 ELSE 0 END AS opened
    FROM per_run
    WINDOW k AS (PARTITION BY ano, complemento, codigo_fabricante, marca, modelo ORDER BY lote)
),
versions AS (
    SELECT *, sum(opened) OVER (PARTITION BY ano, complemento, codigo_fabricante, marca, modelo ORDER BY lote
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM flagged
),
stretches AS (
    SELECT ano, complemento, codigo_fabricante, marca, modelo, v, min(lote) AS desde_lote, any_value(fabricante) AS fabricante
    FROM versions GROUP BY ano, complemento, codigo_fabricante, marca, modelo, v
)
SELECT ano, complemento, codigo_fabricante, marca, modelo, fabricante, desde_lote,
    lead(desde_lote) OVER k - 1 AS ate_lote, lead(desde_lote) OVER k IS NULL AS vigente
FROM stretches
WINDOW k AS (PARTITION BY ano, complemento, codigo_fabricante, marca, modelo ORDER BY desde_lote)
