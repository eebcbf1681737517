-- Conformed staging rows of the three feeds that pass the load rules.
WITH f AS (
  SELECT 'GPRS' AS feed, id_sesion AS id_registro, id_operador, id_tarifa_aplicada, fecha_hora_conexion AS fecha_hora,
         coalesce(total_volumen_kb, 0) AS volumen_kb, CAST(0 AS DECIMAL(14, 2)) AS duracion_min, 0 AS cantidad_eventos,
         monto_sdr, monto_local_usd, fecha_registro FROM byte_gprs_sv
  UNION ALL SELECT 'PORTAL', id_llamada, id_operador, id_tarifa_aplicada, fecha_hora_llamada, 0, coalesce(duracion_facturada_min, 0), 0,
         monto_sdr, monto_local_usd, fecha_registro FROM byte_portal_sv
  UNION ALL SELECT 'CAMEL', id_evento, id_operador, id_tarifa_aplicada, fecha_hora_evento, 0, 0, 1,
         monto_sdr, monto_local_usd, fecha_registro FROM byte_camel_sv
), c AS (
  SELECT *, upper(regexp_replace(id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS cid FROM f
)
SELECT feed, id_registro, cid AS id_operador, id_tarifa_aplicada AS id_tarifa, fecha_hora,
       CAST(volumen_kb AS DECIMAL(12, 2)) AS volumen_kb, CAST(duracion_min AS DECIMAL(8, 2)) AS duracion_min,
       CAST(cantidad_eventos AS INTEGER) AS cantidad_eventos,
       CAST(monto_sdr AS DECIMAL(10, 4)) AS monto_sdr, CAST(monto_local_usd AS DECIMAL(10, 4)) AS monto_local_usd, fecha_registro
FROM c
WHERE fecha_hora IS NOT NULL AND fecha_hora >= TIMESTAMP '2020-01-01 00:00:00' AND fecha_hora < TIMESTAMP '2031-01-01 00:00:00'
  AND cid IS NOT NULL AND cid <> ''
  AND (monto_sdr IS NULL OR abs(monto_sdr) < 1000000) AND (monto_local_usd IS NULL OR abs(monto_local_usd) < 1000000)
  AND abs(volumen_kb) < 10000000000 AND abs(duracion_min) < 1000000
