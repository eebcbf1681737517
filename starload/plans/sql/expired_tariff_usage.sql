-- Distinct records charged under a tariff not valid on the event day, per the extract in force.
WITH f AS (
  SELECT 'GPRS' AS feed, id_sesion AS id_registro, id_tarifa_aplicada, fecha_hora_conexion AS fecha_hora, monto_sdr, fecha_registro FROM byte_gprs_sv
  UNION ALL SELECT 'PORTAL', id_llamada, id_tarifa_aplicada, fecha_hora_llamada, monto_sdr, fecha_registro FROM byte_portal_sv
  UNION ALL SELECT 'CAMEL', id_evento, id_tarifa_aplicada, fecha_hora_evento, monto_sdr, fecha_registro FROM byte_camel_sv
), d AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY feed, id_registro ORDER BY fecha_registro) = 1
), r AS (
  SELECT d.*, (SELECT max(fecha_extraccion) FROM tarifas WHERE fecha_extraccion <= CAST(d.fecha_hora AS DATE)) AS ext
  FROM d WHERE fecha_hora IS NOT NULL AND id_tarifa_aplicada IS NOT NULL
), j AS (
  SELECT r.*, t.id_tarifa AS tid, t.fecha_inicio_vigencia AS s, t.fecha_fin_vigencia AS e
  FROM r LEFT JOIN tarifas t ON t.fecha_extraccion = r.ext AND t.id_tarifa = r.id_tarifa_aplicada
)
SELECT id_tarifa_aplicada AS id_tarifa, reason, count(*) AS n_records, CAST(sum(monto_sdr) AS DECIMAL(24, 4)) AS monto_sdr
FROM (
  SELECT *, CASE WHEN tid IS NULL THEN 'UNKNOWN_TARIFF'
                 WHEN s IS NOT NULL AND CAST(fecha_hora AS DATE) < s THEN 'NOT_YET_VALID'
                 WHEN e IS NOT NULL AND CAST(fecha_hora AS DATE) > e THEN 'EXPIRED' END AS reason
  FROM j
) WHERE reason IS NOT NULL
GROUP BY 1, 2
