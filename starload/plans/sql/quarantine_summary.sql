-- Rows the full load sets aside, per target table and first failing rule.
WITH opq AS (
  SELECT CASE WHEN length(nk_id_operador) > 10 OR length(nombre_operador) > 100 OR length(status) > 20
                OR length(nk_id_pais) > 5 OR length(nombre_pais) > 100 OR length(prefijo_telefonico) > 10 THEN 'TOO_LONG' END AS reason
  FROM op_src
), taq AS (
  SELECT CASE WHEN tipo_trafico IS NULL OR costo_unidad IS NULL OR fecha_inicio_vigencia IS NULL THEN 'NOT_NULL'
              WHEN length(tipo_trafico) > 30 OR length(moneda) > 3 THEN 'TOO_LONG'
              WHEN abs(costo_unidad) >= 1000000 THEN 'OUT_OF_RANGE' END AS reason
  FROM ta_src
), raq AS (
  SELECT CASE WHEN factor_cambio IS NULL THEN 'NOT_NULL'
              WHEN length(moneda_origen) > 3 OR length(moneda_destino) > 3 THEN 'TOO_LONG' END AS reason
  FROM ra_src
), fq AS (
  SELECT CASE WHEN abs(volumen_kb) >= 10000000000 OR abs(duracion_min) >= 1000000 OR abs(monto_sdr) >= 1000000
                OR abs(monto_local_usd) >= 1000000 THEN 'OUT_OF_RANGE'
              WHEN t IS NOT NULL AND CAST(t AS DATE) NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN 'NOT_IN_CALENDAR' END AS reason
  FROM feeds
), sq AS (
  SELECT CASE WHEN length(estado_envio) > 30 THEN 'TOO_LONG'
              WHEN abs(monto_total_sdr) >= 100000000 THEN 'OUT_OF_RANGE'
              WHEN (sk_fecha_creacion <> -1 AND sk_fecha_creacion NOT BETWEEN 20200101 AND 20301231)
                OR (sk_fecha_envio <> -1 AND sk_fecha_envio NOT BETWEEN 20200101 AND 20301231) THEN 'NOT_IN_CALENDAR' END AS reason
  FROM ship_rows
)
SELECT 'dim_operador' AS table_name, reason, count(*) AS n_rows FROM opq WHERE reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'dim_tarifa', reason, count(*) FROM taq WHERE reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'dim_tasa_cambio', reason, count(*) FROM raq WHERE reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'fact_roaming', reason, count(*) FROM fq WHERE reason IS NOT NULL GROUP BY 2
UNION ALL SELECT 'fact_envio_tap', reason, count(*) FROM sq WHERE reason IS NOT NULL GROUP BY 2
