-- Feed OEM codes that no catalogue product reaches.
SELECT codigo_fabricante, count(*) AS linhas, max(lote) AS ultimo_lote
FROM fitment_feed
WHERE codigo_fabricante IS NOT NULL AND codigo_fabricante NOT IN (
    SELECT a.codigo_fabricante FROM code_aliases a
    WHERE a.codigo_fabricante IS NOT NULL AND a.alias IN (SELECT codigo FROM catalog_rows WHERE codigo IS NOT NULL)
)
GROUP BY codigo_fabricante
