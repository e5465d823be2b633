-- Alias lines matching no catalogue code, with near matches flagged.
SELECT alias, codigo_fabricante, count(*) AS linhas,
    EXISTS (SELECT 1 FROM catalog_rows c WHERE c.codigo IS NOT NULL
            AND lower(trim(c.codigo)) = lower(trim(a.alias))) AS quase
FROM code_aliases a
WHERE alias IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_rows c WHERE c.codigo = a.alias)
GROUP BY alias, codigo_fabricante
