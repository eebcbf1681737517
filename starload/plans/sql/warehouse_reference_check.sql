-- Fact date keys outside the calendar in the rows the full load would write, before quarantine.
WITH u AS (
  SELECT coalesce(CAST(year(t) * 10000 + month(t) * 100 + day(t) AS INTEGER), -1) AS k
  FROM (SELECT fecha_hora_conexion AS t FROM byte_gprs_sv UNION ALL SELECT fecha_hora_llamada FROM byte_portal_sv
        UNION ALL SELECT fecha_hora_evento FROM byte_camel_sv)
), s AS (
  SELECT coalesce(CAST(year(fecha_creacion) * 10000 + month(fecha_creacion) * 100 + day(fecha_creacion) AS INTEGER), -1) AS c,
         coalesce(CAST(year(fecha_envio_ftp) * 10000 + month(fecha_envio_ftp) * 100 + day(fecha_envio_ftp) AS INTEGER), -1) AS e
  FROM byte_envio_tap_log
)
SELECT 'fact_roaming' AS fact_table, 'sk_fecha' AS key_column, k AS key_value, count(*) AS n_rows
FROM u WHERE k <> -1 AND k NOT IN (SELECT sk_fecha FROM cal) GROUP BY 3
UNION ALL
SELECT 'fact_envio_tap', 'sk_fecha_creacion', c, count(*) FROM s WHERE c <> -1 AND c NOT IN (SELECT sk_fecha FROM cal) GROUP BY 3
UNION ALL
SELECT 'fact_envio_tap', 'sk_fecha_envio', e, count(*) FROM s WHERE e <> -1 AND e NOT IN (SELECT sk_fecha FROM cal) GROUP BY 3
