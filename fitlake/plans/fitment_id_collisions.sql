-- Concatenated key texts shared by distinct complete keys.
SELECT texto, count(*) AS chaves FROM (
    SELECT DISTINCT ano, complemento, codigo_fabricante, marca, modelo,
        CAST(ano AS VARCHAR) || complemento || codigo_fabricante || marca || modelo AS texto
    FROM vehicle_tokens
    WHERE ano IS NOT NULL AND complemento IS NOT NULL AND codigo_fabricante IS NOT NULL AND marca IS NOT NULL AND modelo IS NOT NULL
) GROUP BY texto HAVING count(*) >= 2
