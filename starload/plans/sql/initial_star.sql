-- The star of a full load with its defaults, as DuckDB common table expressions.
-- clean(x) is written out as upper(regexp_replace(x, edge white space)).
cal AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS sk_fecha, CAST(d AS DATE) AS fecha,
         CAST(year(d) * 100 + month(d) AS INTEGER) AS anio_mes, isodow(d) IN (6, 7) AS es_fin_semana
  FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)
  UNION ALL SELECT -1, DATE '1900-01-01', 190001, false
),
op_src AS (
  SELECT upper(regexp_replace(o.id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS nk_id_operador,
         upper(regexp_replace(coalesce(o.nombre_operador, 'OPERADOR DESCONOCIDO'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS nombre_operador,
         upper(regexp_replace(coalesce(o.status, 'DESCONOCIDO'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS status,
         upper(regexp_replace(coalesce(o.id_pais, 'N/D'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS nk_id_pais,
         upper(regexp_replace(coalesce(p.nombre_pais, 'PAÍS DESCONOCIDO'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS nombre_pais,
         regexp_replace(coalesce(p.prefijo_telefonico, '000'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g') AS prefijo_telefonico
  FROM operadores o LEFT JOIN pais p ON o.id_pais = p.id_pais
  WHERE o.fecha_extraccion = (SELECT max(fecha_extraccion) FROM operadores)
),
op_ok AS (
  SELECT * FROM op_src
  WHERE length(nk_id_operador) <= 10 AND length(nombre_operador) <= 100 AND length(status) <= 20
    AND length(nk_id_pais) <= 5 AND length(nombre_pais) <= 100 AND length(prefijo_telefonico) <= 10
),
dim_operador AS (
  SELECT CAST(row_number() OVER (ORDER BY nk_id_operador, nombre_operador, status, nk_id_pais, nombre_pais, prefijo_telefonico) AS INTEGER) AS sk_operador,
         nk_id_operador, nombre_operador, status, nk_id_pais, nombre_pais, prefijo_telefonico,
         DATE '1900-01-01' AS fecha_inicio_vigencia, DATE '2999-12-31' AS fecha_fin_vigencia
  FROM op_ok
  UNION ALL SELECT -1, 'N/A', 'DESCONOCIDO', 'N/A', 'N/A', 'DESCONOCIDO', 'N/A', DATE '1900-01-01', DATE '2999-12-31'
),
ta_src AS (
  SELECT id_tarifa AS nk_id_tarifa,
         CASE upper(regexp_replace(tipo_trafico, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'))
              WHEN 'GPRS' THEN 'GPRS - DATOS MÓVILES' WHEN 'PORTAL' THEN 'PORTAL - VOZ' WHEN 'CAMEL' THEN 'CAMEL - EVENTOS'
              ELSE upper(regexp_replace(tipo_trafico, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) END AS tipo_trafico,
         round(costo_unidad, 4) AS costo_unidad,
         upper(regexp_replace(coalesce(moneda, 'USD'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS moneda,
         fecha_inicio_vigencia, coalesce(fecha_fin_vigencia, DATE '2999-12-31') AS fecha_fin_vigencia
  FROM tarifas WHERE fecha_extraccion = (SELECT max(fecha_extraccion) FROM tarifas)
),
ta_ok AS (
  SELECT * FROM ta_src
  WHERE tipo_trafico IS NOT NULL AND costo_unidad IS NOT NULL AND fecha_inicio_vigencia IS NOT NULL
    AND length(moneda) <= 3 AND length(tipo_trafico) <= 30 AND abs(costo_unidad) < 1000000
),
dim_tarifa AS (
  SELECT CAST(row_number() OVER (ORDER BY nk_id_tarifa, tipo_trafico, costo_unidad, moneda) AS INTEGER) AS sk_tarifa,
         nk_id_tarifa, tipo_trafico, CAST(costo_unidad AS DECIMAL(10, 4)) AS costo_unidad, moneda,
         fecha_inicio_vigencia, fecha_fin_vigencia
  FROM ta_ok
  UNION ALL SELECT -1, -1, 'N/A', 0, 'N/A', DATE '1900-01-01', DATE '2999-12-31'
),
ra_src AS (
  SELECT id_tasa AS nk_id_tasa,
         upper(regexp_replace(coalesce(moneda_origen, 'N/D'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS moneda_origen,
         upper(regexp_replace(coalesce(moneda_destino, 'USD'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS moneda_destino,
         factor_cambio,
         CAST(CAST(fecha_desde AS DATE) AS TIMESTAMP) AS fecha_desde,
         coalesce(CAST(CAST(fecha_hasta AS DATE) AS TIMESTAMP), TIMESTAMP '2999-12-31 00:00:00') AS fecha_hasta
  FROM tasa_de_cambio
),
dim_tasa_cambio AS (
  SELECT CAST(row_number() OVER (ORDER BY nk_id_tasa) AS INTEGER) AS sk_tasa, *
  FROM ra_src WHERE factor_cambio IS NOT NULL AND length(moneda_origen) <= 3 AND length(moneda_destino) <= 3
  UNION ALL SELECT -1, -1, 'N/A', 'N/A', 1, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '2999-12-31 00:00:00'
),
feeds AS (
  SELECT id_operador, id_tarifa_aplicada, fecha_hora_conexion AS t, coalesce(total_volumen_kb, 0) AS volumen_kb,
         CAST(0 AS DECIMAL(14, 2)) AS duracion_min, coalesce(monto_sdr, 0) AS monto_sdr, coalesce(monto_local_usd, 0) AS monto_local_usd, 0 AS cantidad_eventos
  FROM byte_gprs_sv
  UNION ALL
  SELECT id_operador, id_tarifa_aplicada, fecha_hora_llamada, 0, coalesce(duracion_facturada_min, 0), coalesce(monto_sdr, 0), coalesce(monto_local_usd, 0), 0
  FROM byte_portal_sv
  UNION ALL
  SELECT id_operador, id_tarifa_aplicada, fecha_hora_evento, 0, 0, coalesce(monto_sdr, 0), coalesce(monto_local_usd, 0), 1
  FROM byte_camel_sv
),
feeds_ok AS (
  SELECT *, coalesce(CAST(year(t) * 10000 + month(t) * 100 + day(t) AS INTEGER), -1) AS sk_fecha FROM feeds
  WHERE abs(volumen_kb) < 10000000000 AND abs(duracion_min) < 1000000 AND abs(monto_sdr) < 1000000 AND abs(monto_local_usd) < 1000000
    AND (t IS NULL OR (CAST(t AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'))
),
op_key AS (SELECT nk_id_operador, max(sk_operador) AS sk_operador FROM dim_operador GROUP BY 1),
ta_key AS (SELECT nk_id_tarifa, max(sk_tarifa) AS sk_tarifa FROM dim_tarifa GROUP BY 1),
sdr_starts AS (SELECT fecha_desde, max(sk_tasa) AS sk_tasa FROM dim_tasa_cambio WHERE moneda_origen = 'SDR' GROUP BY 1),
fact_keyed AS (
  SELECT f.*, coalesce(o.sk_operador, -1) AS sk_operador, coalesce(k.sk_tarifa, -1) AS sk_tarifa
  FROM feeds_ok f
  LEFT JOIN op_key o ON o.nk_id_operador = upper(regexp_replace(f.id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'))
  LEFT JOIN ta_key k ON k.nk_id_tarifa = coalesce(f.id_tarifa_aplicada, -1)
),
fact_roaming AS (
  SELECT f.sk_fecha, f.sk_operador, f.sk_tarifa, coalesce(s.sk_tasa, -1) AS sk_tasa,
         CAST(f.volumen_kb AS DECIMAL(12, 2)) AS volumen_kb, CAST(f.duracion_min AS DECIMAL(8, 2)) AS duracion_min,
         CAST(f.monto_sdr AS DECIMAL(10, 4)) AS monto_sdr, CAST(f.monto_local_usd AS DECIMAL(10, 4)) AS monto_local_usd,
         f.cantidad_eventos
  FROM fact_keyed f ASOF LEFT JOIN sdr_starts s ON f.t >= s.fecha_desde
),
ship_rows AS (
  SELECT coalesce(CAST(year(fecha_creacion) * 10000 + month(fecha_creacion) * 100 + day(fecha_creacion) AS INTEGER), -1) AS sk_fecha_creacion,
         coalesce(CAST(year(fecha_envio_ftp) * 10000 + month(fecha_envio_ftp) * 100 + day(fecha_envio_ftp) AS INTEGER), -1) AS sk_fecha_envio,
         upper(regexp_replace(id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS cid,
         upper(regexp_replace(coalesce(estado_envio, 'DESCONOCIDO'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS estado_envio,
         coalesce(cantidad_cdrs_incluidos, 0) AS cantidad_cdrs_incluidos, coalesce(monto_total_sdr, 0) AS monto_total_sdr,
         coalesce(intento_transmision, 0) AS intento_transmision, 1 AS cantidad_envios
  FROM byte_envio_tap_log
),
fact_envio_tap AS (
  SELECT s.sk_fecha_creacion, s.sk_fecha_envio, coalesce(o.sk_operador, -1) AS sk_operador, s.estado_envio,
         s.cantidad_cdrs_incluidos, CAST(s.monto_total_sdr AS DECIMAL(12, 4)) AS monto_total_sdr, s.intento_transmision, s.cantidad_envios
  FROM ship_rows s LEFT JOIN op_key o ON o.nk_id_operador = s.cid
  WHERE length(s.estado_envio) <= 30 AND abs(s.monto_total_sdr) < 100000000
    AND (s.sk_fecha_creacion = -1 OR s.sk_fecha_creacion BETWEEN 20200101 AND 20301231)
    AND (s.sk_fecha_envio = -1 OR s.sk_fecha_envio BETWEEN 20200101 AND 20301231)
)
