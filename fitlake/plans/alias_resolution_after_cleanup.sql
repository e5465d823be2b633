-- Products that reach each OEM code exactly and after trimming and case folding.
, lines AS (SELECT DISTINCT alias, codigo_fabricante FROM code_aliases WHERE alias IS NOT NULL AND codigo_fabricante IS NOT NULL),
pairs AS (
    SELECT l.codigo_fabricante, p AS produto, max(CAST(p.codigo = l.alias AS INT)) AS exato
    FROM products p JOIN lines l
        ON lower(regexp_replace(p.codigo, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(l.alias, '^\s+|\s+$', '', 'g'))
    GROUP BY l.codigo_fabricante, p
)
SELECT codigo_fabricante, CAST(sum(exato) AS BIGINT) AS produtos_exatos, count(*) AS produtos_limpos, sum(exato) = 0 AS recuperado
FROM pairs GROUP BY codigo_fabricante
