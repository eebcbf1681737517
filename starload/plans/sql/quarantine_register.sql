-- Source rows that the ingest jobs and the dimension refreshes of April set aside, by record and first reason.
WITH feeds AS (
    SELECT 'byte_gprs_sv' AS source_table, id_sesion AS id, id_operador, fecha_hora_conexion AS t, monto_sdr, monto_local_usd, total_volumen_kb AS volumen, 0 AS minutos FROM byte_gprs_sv
    UNION ALL
    SELECT 'byte_portal_sv', id_llamada, id_operador, fecha_hora_llamada, monto_sdr, monto_local_usd, 0, duracion_facturada_min FROM byte_portal_sv
    UNION ALL
    SELECT 'byte_camel_sv', id_evento, id_operador, fecha_hora_evento, monto_sdr, monto_local_usd, 0, 0 FROM byte_camel_sv
), operators AS (
    SELECT upper(regexp_replace(id_operador, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS id,
           upper(regexp_replace(coalesce(nombre_operador, 'OPERADOR DESCONOCIDO'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS name,
           upper(regexp_replace(coalesce(status, 'DESCONOCIDO'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS status,
           upper(regexp_replace(coalesce(id_pais, 'N/D'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS country,
           id_pais AS raw_country
    FROM operadores WHERE fecha_extraccion = DATE '2024-04-01'
), disputed AS (
    SELECT id FROM operators WHERE length(name) <= 100 GROUP BY id HAVING count(DISTINCT (name, status, country, raw_country IN (SELECT id_pais FROM pais))) > 1
), newest AS (
    SELECT * FROM tasa_de_cambio WHERE fecha_desde < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY moneda_origen, moneda_destino ORDER BY fecha_desde DESC NULLS FIRST, id_tasa DESC) = 1
), aside AS (
    SELECT source_table, id::VARCHAR AS source_id,
           CASE WHEN t IS NULL OR t < TIMESTAMP '2020-01-01' OR t >= TIMESTAMP '2031-01-01' THEN 'BAD_TIME'
                WHEN coalesce(regexp_replace(id_operador, '[\s\x{00A0}]+', '', 'g'), '') = '' THEN 'NO_OPERATOR'
                WHEN abs(monto_sdr) >= 1000000 OR abs(monto_local_usd) >= 1000000 OR abs(volumen) >= 10000000000 OR abs(minutos) >= 1000000 THEN 'OUT_OF_RANGE' END AS reason
    FROM feeds
    UNION ALL
    SELECT 'byte_envio_tap_log', id_log::VARCHAR,
           CASE WHEN fecha_creacion IS NULL THEN 'NO_CREATION'
                WHEN fecha_envio_ftp < fecha_creacion THEN 'SENT_BEFORE_CREATION'
                WHEN coalesce(regexp_replace(id_operador, '[\s\x{00A0}]+', '', 'g'), '') = '' THEN 'NO_OPERATOR'
                WHEN upper(regexp_replace(estado_envio, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) NOT IN ('ENV', 'PEN', 'ERR', 'RECH') THEN 'BAD_STATUS'
                WHEN abs(monto_total_sdr) >= 100000000 THEN 'OUT_OF_RANGE' END
    FROM byte_envio_tap_log
    UNION ALL
    SELECT 'operadores', id, CASE WHEN length(name) > 100 THEN 'TOO_LONG' WHEN id IN (SELECT id FROM disputed) THEN 'CONFLICT' END FROM operators
    UNION ALL
    SELECT 'tarifas', id_tarifa::VARCHAR,
           CASE WHEN tipo_trafico IS NULL OR costo_unidad IS NULL THEN 'NOT_NULL'
                WHEN length(regexp_replace(moneda, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) > 3 THEN 'TOO_LONG' END
    FROM tarifas WHERE fecha_extraccion = DATE '2024-04-01'
    UNION ALL
    SELECT 'tasa_de_cambio', id_tasa::VARCHAR,
           CASE WHEN moneda_origen IS NULL OR moneda_destino IS NULL OR factor_cambio IS NULL THEN 'NOT_NULL'
                WHEN greatest(length(trim(moneda_origen)), length(trim(moneda_destino))) > 3 THEN 'TOO_LONG' END
    FROM newest
)
SELECT source_table, source_id, reason, count(*) AS n_rows FROM aside WHERE reason IS NOT NULL GROUP BY ALL
