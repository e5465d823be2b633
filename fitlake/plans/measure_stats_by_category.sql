-- Weight and height statistics per category.
SELECT categoria, count(*) AS produtos, count(peso_bruto_kg) AS com_peso,
    min(peso_bruto_kg) AS peso_min, max(peso_bruto_kg) AS peso_max,
    avg(CAST(peso_bruto_kg AS DOUBLE)) AS peso_medio, avg(CAST(altura_cm AS DOUBLE)) AS altura_medio
FROM silver_products_typed GROUP BY categoria
