-- Distinct (make, model) pairs, both non-NULL, per OEM code of the feed.
SELECT codigo_fabricante,
    count(DISTINCT (marca, modelo)) FILTER (WHERE marca IS NOT NULL AND modelo IS NOT NULL) AS veiculos
FROM fitment_feed WHERE codigo_fabricante IS NOT NULL GROUP BY codigo_fabricante
