-- Keys added, removed and changed between consecutive runs.
, per_run AS (
    SELECT lote, ano, complemento, codigo_fabricante, marca, modelo, fabricante FROM (
        SELECT *, row_number() OVER (PARTITION BY lote, ano, complemento, codigo_fabricante, marca, modelo
            ORDER BY coletado_em DESC, fabricante DESC NULLS LAST) AS rn
        FROM vehicle_tokens
    ) WHERE rn = 1
),
runs AS (SELECT unnest(range((SELECT min(lote) + 1 FROM fitment_feed), (SELECT max(lote) + 1 FROM fitment_feed))) AS lote),
pairs AS (
    SELECT coalesce(c.lote, p.lote + 1) AS lote, c.lote IS NOT NULL AS now_, p.lote IS NOT NULL AS before_,
        c.fabricante AS f_now, p.fabricante AS f_before
    FROM per_run c FULL OUTER JOIN per_run p
      ON c.lote = p.lote + 1 AND c.ano IS NOT DISTINCT FROM p.ano AND c.complemento IS NOT DISTINCT FROM p.complemento
     AND c.codigo_fabricante IS NOT DISTINCT FROM p.codigo_fabricante AND c.marca IS NOT DISTINCT FROM p.marca
     AND c.modelo IS NOT DISTINCT FROM p.modelo
)
SELECT r.lote, m.mudanca,
    coalesce((SELECT count(*) FROM pairs x WHERE x.lote = r.lote AND (
        (m.mudanca = 'added' AND x.now_ AND NOT x.before_) OR
        (m.mudanca = 'removed' AND x.before_ AND NOT x.now_) OR
        (m.mudanca = 'changed' AND x.now_ AND x.before_ AND x.f_now IS DISTINCT FROM x.f_before))), 0) AS chaves
FROM runs r, (VALUES ('added'), ('removed'), ('changed')) AS m(mudanca)
