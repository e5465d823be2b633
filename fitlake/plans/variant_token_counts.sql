-- Occurrences of each token and distinct records carrying it.
SELECT complemento AS token, count(*) AS linhas, count(DISTINCT (ano, codigo_fabricante, marca, modelo)) AS registros
FROM vehicle_tokens GROUP BY complemento
