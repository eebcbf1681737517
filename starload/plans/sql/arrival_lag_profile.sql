-- Lateness of distinct records per feed and event day.
WITH f AS (
  SELECT 'GPRS' AS feed, id_sesion AS id_registro, fecha_hora_conexion AS fecha_hora, fecha_registro FROM byte_gprs_sv
  UNION ALL SELECT 'PORTAL', id_llamada, fecha_hora_llamada, fecha_registro FROM byte_portal_sv
  UNION ALL SELECT 'CAMEL', id_evento, fecha_hora_evento, fecha_registro FROM byte_camel_sv
), d AS (
  SELECT *, epoch_us(fecha_registro) - epoch_us(fecha_hora) AS lag
  FROM f QUALIFY row_number() OVER (PARTITION BY feed, id_registro ORDER BY fecha_registro) = 1
)
SELECT feed, CAST(fecha_hora AS DATE) AS fecha, count(*) AS n_records,
       count(*) FILTER (WHERE lag < 3600000000) AS lag_under_1h,
       count(*) FILTER (WHERE lag >= 3600000000 AND lag < 86400000000) AS lag_1h_to_1d,
       count(*) FILTER (WHERE lag >= 86400000000 AND lag < 15 * 86400000000) AS lag_1d_to_15d,
       count(*) FILTER (WHERE lag >= 15 * 86400000000) AS lag_over_15d
FROM d WHERE fecha_hora >= TIMESTAMP '2024-01-01 00:00:00' AND fecha_hora < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY 1, 2
