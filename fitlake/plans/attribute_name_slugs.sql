-- Attribute names, their slugs and slug clashes.
SELECT nome_atributo, slug, linhas, (count(*) OVER (PARTITION BY slug) > 1 OR slug = '') AS conflito
FROM (
    SELECT nome_atributo, count(*) AS linhas,
        trim(regexp_replace(lower(strip_accents(nome_atributo)), '[^a-z0-9]+', '_', 'g'), '_') AS slug
    FROM catalog_rows WHERE nome_atributo IS NOT NULL GROUP BY nome_atributo
)
