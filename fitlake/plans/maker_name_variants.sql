-- Manufacturer spellings differing only in case or spacing.
SELECT forma_normal, count(*) AS grafias, sum(n) AS linhas, first(fabricante ORDER BY n DESC, fabricante ASC) AS mais_comum
FROM (
    SELECT fabricante, count(*) AS n,
        regexp_replace(regexp_replace(lower(fabricante), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS forma_normal
    FROM fitment_feed WHERE fabricante IS NOT NULL GROUP BY fabricante
) GROUP BY forma_normal HAVING count(*) >= 2
