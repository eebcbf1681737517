-- Earlier-design tariff dimension of the latest extract.
SELECT CAST(row_number() OVER (ORDER BY id_tarifa) AS INTEGER) AS sk_tarifa, id_tarifa AS nk_id_tarifa,
       CASE t WHEN 'GPRS' THEN 'Datos Móviles' WHEN 'PORTAL' THEN 'Llamadas de Voz' WHEN 'CAMEL' THEN 'Servicios Inteligentes' ELSE t END AS tipo_trafico,
       CAST(coalesce(round(costo_unidad, 4), 0) AS DECIMAL(10, 4)) AS costo_unidad,
       CASE m WHEN 'EUR' THEN 'Euros' WHEN 'SDR' THEN 'Derechos Especiales de Giro' ELSE m END AS moneda,
       coalesce(fecha_inicio_vigencia, DATE '1900-01-01') AS fecha_inicio_vigencia,
       coalesce(fecha_fin_vigencia, DATE '2999-12-31') AS fecha_fin_vigencia
FROM (
  SELECT *, upper(regexp_replace(coalesce(tipo_trafico, 'N/A'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS t,
            upper(regexp_replace(coalesce(moneda, 'N/A'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS m
  FROM tarifas WHERE fecha_extraccion = (SELECT max(fecha_extraccion) FROM tarifas)
)
