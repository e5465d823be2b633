-- NULL and blank counts per run and column.
SELECT lote, coluna, count(*) AS linhas, count(*) FILTER (WHERE v IS NULL) AS nulos,
    count(*) FILTER (WHERE coluna <> 'ano' AND regexp_replace(v, '^\s+|\s+$', '', 'g') = '') AS vazios
FROM (
    SELECT lote, 'ano' AS coluna, CAST(ano AS VARCHAR) AS v FROM fitment_feed
    UNION ALL SELECT lote, 'codigo_fabricante', codigo_fabricante FROM fitment_feed
    UNION ALL SELECT lote, 'complemento', complemento FROM fitment_feed
    UNION ALL SELECT lote, 'fabricante', fabricante FROM fitment_feed
    UNION ALL SELECT lote, 'marca', marca FROM fitment_feed
    UNION ALL SELECT lote, 'modelo', modelo FROM fitment_feed
) GROUP BY lote, coluna
