-- Categories that no compatible part covers, per vehicle.
, fitted AS (
    SELECT DISTINCT marca, modelo, ano, codigo_fabricante FROM silver_vehicles WHERE marca IS NOT NULL AND modelo IS NOT NULL AND ano IS NOT NULL
),
reached AS (
    SELECT DISTINCT codigo_fabricante FROM code_aliases WHERE alias IN (SELECT codigo FROM catalog_rows WHERE codigo IS NOT NULL)
        AND codigo_fabricante IS NOT NULL
),
categories AS (SELECT DISTINCT categoria FROM catalog_rows WHERE categoria IS NOT NULL),
covered AS (SELECT DISTINCT veiculo_marca, veiculo_modelo, veiculo_ano, produto_categoria FROM gold),
vehicles AS (
    SELECT marca, modelo, ano, count(DISTINCT codigo_fabricante) FILTER (WHERE codigo_fabricante NOT IN (SELECT codigo_fabricante FROM reached))
        AS codigos_sem_produto
    FROM fitted GROUP BY marca, modelo, ano
),
gaps AS (
    SELECT marca, modelo, ano, list(categoria ORDER BY categoria) AS faltando
    FROM vehicles, categories
    WHERE NOT EXISTS (SELECT 1 FROM covered WHERE veiculo_marca = marca AND veiculo_modelo = modelo AND veiculo_ano = ano AND produto_categoria = categoria)
    GROUP BY marca, modelo, ano
)
SELECT v.marca, v.modelo, v.ano, coalesce(g.faltando, []) AS categorias_faltando, v.codigos_sem_produto
FROM vehicles v LEFT JOIN gaps g ON v.marca = g.marca AND v.modelo = g.modelo AND v.ano = g.ano
