-- Per (make, model) of silver vehicles.
SELECT marca, modelo, min(ano) AS ano_min, max(ano) AS ano_max, count(DISTINCT complemento) AS variantes,
    count(DISTINCT codigo_fabricante) AS codigos_oem, count(*) AS chaves
FROM silver_vehicles GROUP BY marca, modelo
