-- Lines of each input by where they get lost before gold.
, fitted AS (SELECT DISTINCT codigo_fabricante FROM silver_vehicles WHERE codigo_fabricante IS NOT NULL),
flagged AS (
    SELECT 'catalog_rows' AS entrada, CASE
        WHEN codigo IS NULL OR codigo NOT IN (SELECT alias FROM code_aliases WHERE alias IS NOT NULL) THEN 'sem_alias'
        WHEN codigo NOT IN (SELECT alias FROM code_aliases WHERE alias IS NOT NULL AND codigo_fabricante IN (SELECT * FROM fitted)) THEN 'sem_veiculo'
        ELSE 'completo' END AS destino
    FROM catalog_rows
    UNION ALL
    SELECT 'code_aliases', CASE
        WHEN alias IS NULL OR alias NOT IN (SELECT codigo FROM catalog_rows WHERE codigo IS NOT NULL) THEN 'sem_produto'
        WHEN codigo_fabricante IS NULL OR codigo_fabricante NOT IN (SELECT * FROM fitted) THEN 'sem_veiculo'
        ELSE 'completo' END
    FROM code_aliases
    UNION ALL
    SELECT 'fitment_feed', CASE
        WHEN complemento IS NULL THEN 'sem_complemento'
        WHEN codigo_fabricante IS NULL OR codigo_fabricante NOT IN (
            SELECT codigo_fabricante FROM code_aliases
            WHERE codigo_fabricante IS NOT NULL AND alias IN (SELECT codigo FROM catalog_rows WHERE codigo IS NOT NULL)) THEN 'sem_produto'
        ELSE 'completo' END
    FROM fitment_feed
),
ends(entrada, destino) AS (VALUES
    ('catalog_rows', 'sem_alias'), ('catalog_rows', 'sem_veiculo'), ('catalog_rows', 'completo'),
    ('code_aliases', 'sem_produto'), ('code_aliases', 'sem_veiculo'), ('code_aliases', 'completo'),
    ('fitment_feed', 'sem_complemento'), ('fitment_feed', 'sem_produto'), ('fitment_feed', 'completo'))
SELECT e.entrada, e.destino, count(f.entrada) AS linhas
FROM ends e LEFT JOIN flagged f ON e.entrada = f.entrada AND e.destino = f.destino GROUP BY e.entrada, e.destino
