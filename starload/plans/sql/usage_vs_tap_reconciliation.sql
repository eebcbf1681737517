-- Usage SDR against SDR of TAP files sent, per carrier and month.
WITH u AS (
  SELECT o.nk_id_operador, c.anio_mes, sum(f.monto_sdr) AS usage_sdr
  FROM fact_roaming f JOIN cal c ON c.sk_fecha = f.sk_fecha JOIN dim_operador o ON o.sk_operador = f.sk_operador
  GROUP BY 1, 2
), s AS (
  SELECT o.nk_id_operador, c.anio_mes, sum(f.monto_total_sdr) AS shipped_sdr, count(*) AS n_files_sent
  FROM fact_envio_tap f JOIN cal c ON c.sk_fecha = f.sk_fecha_creacion JOIN dim_operador o ON o.sk_operador = f.sk_operador
  WHERE f.estado_envio = 'ENV'
  GROUP BY 1, 2
)
SELECT coalesce(u.nk_id_operador, s.nk_id_operador) AS nk_id_operador, coalesce(u.anio_mes, s.anio_mes) AS anio_mes,
       CAST(coalesce(u.usage_sdr, 0) AS DECIMAL(20, 4)) AS usage_sdr, CAST(coalesce(s.shipped_sdr, 0) AS DECIMAL(22, 4)) AS shipped_sdr,
       CAST(coalesce(s.n_files_sent, 0) AS BIGINT) AS n_files_sent,
       CAST(coalesce(u.usage_sdr, 0) - coalesce(s.shipped_sdr, 0) AS DECIMAL(23, 4)) AS difference
FROM u FULL OUTER JOIN s ON u.nk_id_operador = s.nk_id_operador AND u.anio_mes = s.anio_mes
