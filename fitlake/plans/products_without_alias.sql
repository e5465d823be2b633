-- Products no alias line resolves.
SELECT * FROM products p
WHERE p.codigo IS NULL OR NOT EXISTS (SELECT 1 FROM code_aliases a WHERE a.alias = p.codigo)
