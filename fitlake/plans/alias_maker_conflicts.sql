-- Alias lines whose two codes have no manufacturer in common.
, ours AS (
    SELECT codigo, trim(regexp_replace(lower(fabricante), '\s+', ' ', 'g')) AS forma FROM catalog_rows WHERE codigo IS NOT NULL AND fabricante IS NOT NULL
),
theirs AS (
    SELECT codigo_fabricante, trim(regexp_replace(lower(fabricante), '\s+', ' ', 'g')) AS forma FROM fitment_feed
    WHERE codigo_fabricante IS NOT NULL AND fabricante IS NOT NULL
),
a AS (SELECT codigo, list(DISTINCT forma) AS nomes FROM ours WHERE forma <> '' GROUP BY codigo),
b AS (SELECT codigo_fabricante, list(DISTINCT forma) AS nomes FROM theirs WHERE forma <> '' GROUP BY codigo_fabricante)
SELECT l.alias, l.codigo_fabricante, list_sort(a.nomes) AS fabricantes_catalogo, list_sort(b.nomes) AS fabricantes_feed,
    (SELECT count(DISTINCT (marca, modelo)) FROM silver_vehicles v
        WHERE v.codigo_fabricante = l.codigo_fabricante AND marca IS NOT NULL AND modelo IS NOT NULL) AS veiculos
FROM (SELECT DISTINCT alias, codigo_fabricante FROM code_aliases) l
JOIN a ON l.alias = a.codigo JOIN b ON l.codigo_fabricante = b.codigo_fabricante
WHERE NOT list_has_any(a.nomes, b.nomes)
