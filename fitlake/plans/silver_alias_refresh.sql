-- The alias list unchanged, with the load time.
SELECT alias, codigo_fabricante, TIMESTAMP '2026-01-01 00:00:00' AS dt_insert FROM code_aliases
