-- The vehicle reports on the feed up to each sync run.
, fits AS (
    SELECT DISTINCT r.lote, f.codigo_fabricante AS codigo, f.marca, f.modelo, f.ano
    FROM (SELECT DISTINCT lote FROM fitment_feed WHERE lote IS NOT NULL) r JOIN fitment_feed f ON f.lote <= r.lote
    WHERE f.complemento IS NOT NULL
        AND f.codigo_fabricante IN (SELECT produto_codigo_original_fabricante FROM product_codes WHERE produto_codigo_original_fabricante IS NOT NULL)
),
by_vehicle AS (
    SELECT lote, marca, modelo, count(DISTINCT codigo) AS n FROM fits WHERE marca IS NOT NULL GROUP BY lote, marca, modelo
    QUALIFY row_number() OVER (PARTITION BY lote ORDER BY n DESC, marca, modelo NULLS LAST) = 1
),
by_year AS (
    SELECT lote, ano, count(DISTINCT codigo) AS n FROM fits WHERE marca IS NOT NULL GROUP BY lote, ano
    QUALIFY row_number() OVER (PARTITION BY lote ORDER BY n DESC, ano NULLS LAST) = 1
)
SELECT r.lote,
    (SELECT count(DISTINCT codigo) FROM fits f WHERE f.lote = r.lote) AS codigos_com_veiculo,
    (SELECT count(DISTINCT (codigo, marca, modelo)) FROM fits f WHERE f.lote = r.lote AND marca IS NOT NULL AND modelo IS NOT NULL) AS pares,
    v.marca, v.modelo, v.n AS qtd_veiculo, y.ano, y.n AS qtd_ano
FROM (SELECT DISTINCT lote FROM fitment_feed WHERE lote IS NOT NULL) r
LEFT JOIN by_vehicle v ON v.lote = r.lote LEFT JOIN by_year y ON y.lote = r.lote
