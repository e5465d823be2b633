-- Rows fetched before the latest fetch of all earlier runs.
, marks AS (
    SELECT lote, max(fim) OVER (ORDER BY lote ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marca
    FROM (SELECT lote, max(coletado_em) AS fim FROM fitment_feed GROUP BY lote)
)
SELECT f.lote, count(*) AS linhas, count(*) FILTER (WHERE f.coletado_em < m.marca) AS atrasadas,
    max(CASE WHEN f.coletado_em < m.marca THEN epoch_us(m.marca) - epoch_us(f.coletado_em) END) AS atraso_max_us
FROM fitment_feed f JOIN marks m ON f.lote = m.lote GROUP BY f.lote
