-- Silver vehicles built from sync runs up to 12.
, upto AS (
    SELECT f.lote, f.coletado_em, f.ano, t.token AS complemento, f.codigo_fabricante, f.fabricante, f.marca, f.modelo
    FROM fitment_feed f, unnest(string_split(f.complemento, '|')) AS t(token)
    WHERE f.complemento IS NOT NULL AND f.lote <= 12
)
SELECT ano, complemento, codigo_fabricante, fabricante, marca, modelo,
    sha256(
        coalesce(CAST(length(CAST(ano AS VARCHAR)) AS VARCHAR) || ':' || CAST(ano AS VARCHAR), 'N') ||
        coalesce(CAST(length(complemento) AS VARCHAR) || ':' || complemento, 'N') ||
        coalesce(CAST(length(codigo_fabricante) AS VARCHAR) || ':' || codigo_fabricante, 'N') ||
        coalesce(CAST(length(marca) AS VARCHAR) || ':' || marca, 'N') ||
        coalesce(CAST(length(modelo) AS VARCHAR) || ':' || modelo, 'N')
    ) AS id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ano, complemento, codigo_fabricante, marca, modelo
        ORDER BY lote DESC, coletado_em DESC, fabricante DESC NULLS LAST) AS rn
    FROM upto
) WHERE rn = 1
