-- Aliases mapped to two or more OEM codes.
SELECT alias, count(DISTINCT codigo_fabricante) AS codigos, count(*) AS linhas
FROM code_aliases WHERE alias IS NOT NULL GROUP BY alias HAVING count(DISTINCT codigo_fabricante) >= 2
