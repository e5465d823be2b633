-- Catalogue codes colliding after trimming and case folding.
, folded AS (
    SELECT codigo, lower(regexp_replace(codigo, '^\s+|\s+$', '', 'g')) AS forma
    FROM (SELECT DISTINCT codigo FROM catalog_rows WHERE codigo IS NOT NULL)
),
spellings AS (SELECT forma, count(*) AS grafias FROM folded GROUP BY forma HAVING count(*) >= 2)
SELECT f.codigo, f.forma, s.grafias,
    (SELECT count(*) FROM code_aliases a WHERE a.alias = f.codigo) AS linhas_alias
FROM folded f JOIN spellings s ON f.forma = s.forma
