-- Distinct recoded shipment statuses, numbered in label order.
WITH l AS (
  SELECT DISTINCT CASE s WHEN 'PEN' THEN 'PENDIENTE DE ENVÍO' WHEN 'ENV' THEN 'ENVIADO EXITOSAMENTE'
                         WHEN 'ERR' THEN 'ERROR DE TRANSMISIÓN' WHEN 'RECH' THEN 'RECHAZADO POR SYNIVERSE' ELSE s END AS estado_envio
  FROM (SELECT upper(regexp_replace(coalesce(estado_envio, 'SIN ESTADO'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS s
        FROM byte_envio_tap_log)
  UNION ALL SELECT 'SIN ESTADO' WHERE NOT EXISTS (SELECT 1 FROM byte_envio_tap_log)
)
SELECT CAST(row_number() OVER (ORDER BY estado_envio) AS INTEGER) AS sk_estado_envio, estado_envio FROM l
