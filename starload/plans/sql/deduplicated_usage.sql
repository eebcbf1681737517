-- One row per feed and record id: the first-registered row and the number of copies.
WITH f AS (
  SELECT 'GPRS' AS feed, id_sesion AS id_registro, id_operador, id_tarifa_aplicada, fecha_hora_conexion AS fecha_hora, monto_sdr, monto_local_usd, fecha_registro FROM byte_gprs_sv
  UNION ALL SELECT 'PORTAL', id_llamada, id_operador, id_tarifa_aplicada, fecha_hora_llamada, monto_sdr, monto_local_usd, fecha_registro FROM byte_portal_sv
  UNION ALL SELECT 'CAMEL', id_evento, id_operador, id_tarifa_aplicada, fecha_hora_evento, monto_sdr, monto_local_usd, fecha_registro FROM byte_camel_sv
)
SELECT feed, id_registro, id_operador, id_tarifa_aplicada, fecha_hora, monto_sdr, monto_local_usd, fecha_registro,
       count(*) OVER (PARTITION BY feed, id_registro) AS n_copies
FROM f
QUALIFY row_number() OVER (PARTITION BY feed, id_registro ORDER BY fecha_registro) = 1
