-- Conformed staging rows of the TAP log that pass the load rules.
WITH c AS (
  SELECT id_log, nombre_archivo,
         upper(regexp_replace(id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS id_operador,
         fecha_creacion, fecha_envio_ftp,
         upper(regexp_replace(estado_envio, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS estado_envio,
         cantidad_cdrs_incluidos, monto_total_sdr, intento_transmision, detalle_error, fecha_registro
  FROM byte_envio_tap_log
)
SELECT id_log, nombre_archivo, id_operador, fecha_creacion, fecha_envio_ftp, estado_envio, cantidad_cdrs_incluidos,
       CAST(monto_total_sdr AS DECIMAL(12, 4)) AS monto_total_sdr, intento_transmision, detalle_error, fecha_registro
FROM c
WHERE fecha_creacion IS NOT NULL
  AND NOT coalesce(fecha_envio_ftp < fecha_creacion, false)
  AND id_operador IS NOT NULL AND id_operador <> ''
  AND (estado_envio IS NULL OR estado_envio IN ('ENV', 'PEN', 'ERR', 'RECH'))
  AND (monto_total_sdr IS NULL OR abs(monto_total_sdr) < 100000000)
