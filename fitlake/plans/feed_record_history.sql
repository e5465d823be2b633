-- First and last run of every unsplit record.
SELECT ano, complemento, codigo_fabricante, marca, modelo, min(lote) AS primeiro_lote, max(lote) AS ultimo_lote,
    count(DISTINCT lote) AS lotes, count(*) AS linhas
FROM fitment_feed GROUP BY ano, complemento, codigo_fabricante, marca, modelo
