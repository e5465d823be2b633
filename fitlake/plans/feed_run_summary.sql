-- Volume, codes, keys and fetch window per run.
SELECT f.lote, f.linhas, f.codigos, coalesce(k.chaves, 0) AS chaves, f.inicio, f.fim
FROM (
    SELECT lote, count(*) AS linhas, count(DISTINCT codigo_fabricante) AS codigos,
        min(coletado_em) AS inicio, max(coletado_em) AS fim
    FROM fitment_feed GROUP BY lote
) f LEFT JOIN (
    SELECT lote, count(*) AS chaves FROM (
        SELECT DISTINCT lote, ano, complemento, codigo_fabricante, marca, modelo FROM vehicle_tokens
    ) GROUP BY lote
) k ON f.lote = k.lote
