-- OEM codes shared by two or more aliases.
SELECT codigo_fabricante, count(DISTINCT alias) AS aliases, count(*) AS linhas
FROM code_aliases WHERE codigo_fabricante IS NOT NULL GROUP BY codigo_fabricante HAVING count(DISTINCT alias) >= 2
