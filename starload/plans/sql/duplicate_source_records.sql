-- Record ids held by more than one row, exact copies told apart from re-deliveries.
WITH t AS (
  SELECT 'byte_gprs_sv' AS source_table, id_sesion AS record_id, count(*) AS n_rows, count(DISTINCT g) AS n_distinct,
         min(fecha_registro) AS first_registro, max(fecha_registro) AS last_registro
  FROM (SELECT *, g FROM byte_gprs_sv g) GROUP BY 1, 2
  UNION ALL
  SELECT 'byte_portal_sv', id_llamada, count(*), count(DISTINCT p), min(fecha_registro), max(fecha_registro) FROM byte_portal_sv p GROUP BY 1, 2
  UNION ALL
  SELECT 'byte_camel_sv', id_evento, count(*), count(DISTINCT e), min(fecha_registro), max(fecha_registro) FROM byte_camel_sv e GROUP BY 1, 2
  UNION ALL
  SELECT 'byte_envio_tap_log', id_log, count(*), count(DISTINCT l), min(fecha_registro), max(fecha_registro) FROM byte_envio_tap_log l GROUP BY 1, 2
)
SELECT * FROM t WHERE n_rows > 1
