-- Rows, distinct rows and extra copies per run.
SELECT lote, count(*) AS linhas, count(DISTINCT (lote, coletado_em, ano, codigo_fabricante, complemento, fabricante, marca, modelo)) AS distintas,
    count(*) - count(DISTINCT (lote, coletado_em, ano, codigo_fabricante, complemento, fabricante, marca, modelo)) AS copias_extras
FROM fitment_feed GROUP BY lote
