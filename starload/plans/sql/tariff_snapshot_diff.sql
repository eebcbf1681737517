-- Tariffs of the March and April extracts classified at four-place cost precision.
WITH s AS (
  SELECT fecha_extraccion, id_tarifa,
         CASE upper(regexp_replace(tipo_trafico, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'))
              WHEN 'GPRS' THEN 'GPRS - DATOS MÓVILES' WHEN 'PORTAL' THEN 'PORTAL - VOZ' WHEN 'CAMEL' THEN 'CAMEL - EVENTOS'
              ELSE upper(regexp_replace(tipo_trafico, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) END AS tipo,
         round(costo_unidad, 4) AS cost,
         upper(regexp_replace(coalesce(moneda, 'USD'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS moneda,
         fecha_inicio_vigencia AS ini, coalesce(fecha_fin_vigencia, DATE '2999-12-31') AS fin
  FROM tarifas
), a AS (SELECT * FROM s WHERE fecha_extraccion = DATE '2024-03-01'),
b AS (SELECT * FROM s WHERE fecha_extraccion = DATE '2024-04-01')
SELECT coalesce(a.id_tarifa, b.id_tarifa) AS id_tarifa,
       CASE WHEN a.id_tarifa IS NULL THEN 'NEW' WHEN b.id_tarifa IS NULL THEN 'DELETED'
            WHEN a.tipo IS DISTINCT FROM b.tipo OR a.cost IS DISTINCT FROM b.cost OR a.moneda IS DISTINCT FROM b.moneda
              OR a.ini IS DISTINCT FROM b.ini OR a.fin IS DISTINCT FROM b.fin THEN 'CHANGED'
            ELSE 'UNCHANGED' END AS change,
       CAST(a.cost AS DECIMAL(10, 4)) AS cost_a, CAST(b.cost AS DECIMAL(10, 4)) AS cost_b
FROM a FULL OUTER JOIN b ON a.id_tarifa = b.id_tarifa
