-- Carrier codes in the feeds and the log unknown to the latest operator extract.
WITH known AS (
  SELECT DISTINCT upper(regexp_replace(id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS code
  FROM operadores WHERE fecha_extraccion = (SELECT max(fecha_extraccion) FROM operadores)
), rows AS (
  SELECT 'byte_gprs_sv' AS source_table, id_operador, fecha_hora_conexion AS t FROM byte_gprs_sv
  UNION ALL SELECT 'byte_portal_sv', id_operador, fecha_hora_llamada FROM byte_portal_sv
  UNION ALL SELECT 'byte_camel_sv', id_operador, fecha_hora_evento FROM byte_camel_sv
  UNION ALL SELECT 'byte_envio_tap_log', id_operador, fecha_creacion FROM byte_envio_tap_log
), coded AS (
  SELECT source_table, upper(regexp_replace(id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS code, t FROM rows
)
SELECT source_table, code, count(*) AS n_rows, min(t) AS first_seen, max(t) AS last_seen
FROM coded WHERE code IS NULL OR code NOT IN (SELECT code FROM known)
GROUP BY 1, 2
