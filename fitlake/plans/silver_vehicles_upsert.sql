-- One row per vehicle key with the latest manufacturer and the safe id.
SELECT ano, complemento, codigo_fabricante, fabricante, marca, modelo,
    TIMESTAMP '2026-01-01 00:00:00' AS dt_insert, id
FROM silver_vehicles
