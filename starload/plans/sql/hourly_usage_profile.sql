-- Records per feed and hour of day over distinct records of the first half of 2024.
WITH f AS (
  SELECT 'GPRS' AS feed, id_sesion AS id_registro, fecha_hora_conexion AS fecha_hora, monto_sdr, fecha_registro FROM byte_gprs_sv
  UNION ALL SELECT 'PORTAL', id_llamada, fecha_hora_llamada, monto_sdr, fecha_registro FROM byte_portal_sv
  UNION ALL SELECT 'CAMEL', id_evento, fecha_hora_evento, monto_sdr, fecha_registro FROM byte_camel_sv
), d AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY feed, id_registro ORDER BY fecha_registro) = 1
)
SELECT feed, CAST(hour(fecha_hora) AS INTEGER) AS hora, count(*) AS n_records, CAST(sum(monto_sdr) AS DECIMAL(24, 4)) AS monto_sdr,
       CAST(sum(monto_sdr) AS DOUBLE) / count(monto_sdr) AS avg_monto_sdr
FROM d WHERE fecha_hora >= TIMESTAMP '2024-01-01 00:00:00' AND fecha_hora < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY 1, 2
