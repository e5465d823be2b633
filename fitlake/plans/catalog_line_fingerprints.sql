-- Distinct lines with their safe content hash and occurrences.
SELECT nome_sku, fabricante, codigo, composicao, categoria, nome_atributo, valor_atributo,
    sha256(
        coalesce(CAST(length(nome_sku) AS VARCHAR) || ':' || nome_sku, 'N') ||
        coalesce(CAST(length(fabricante) AS VARCHAR) || ':' || fabricante, 'N') ||
        coalesce(CAST(length(codigo) AS VARCHAR) || ':' || codigo, 'N') ||
        coalesce(CAST(length(composicao) AS VARCHAR) || ':' || composicao, 'N') ||
        coalesce(CAST(length(categoria) AS VARCHAR) || ':' || categoria, 'N') ||
        coalesce(CAST(length(nome_atributo) AS VARCHAR) || ':' || nome_atributo, 'N') ||
        coalesce(CAST(length(valor_atributo) AS VARCHAR) || ':' || valor_atributo, 'N')
    ) AS hash_linha, count(*) AS ocorrencias
FROM catalog_rows GROUP BY nome_sku, fabricante, codigo, composicao, categoria, nome_atributo, valor_atributo
