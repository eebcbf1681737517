-- Seven-day trailing usage per carrier and day, idle days counted as 0.
WITH d AS (
  SELECT o.nk_id_operador, c.fecha, sum(f.volumen_kb) AS volumen_kb, sum(f.monto_sdr) AS monto_sdr
  FROM fact_roaming f JOIN cal c ON c.sk_fecha = f.sk_fecha JOIN dim_operador o ON o.sk_operador = f.sk_operador
  WHERE f.sk_operador <> -1 AND f.sk_fecha <> -1
  GROUP BY 1, 2
), g AS (
  SELECT nk_id_operador, CAST(day AS DATE) AS fecha
  FROM (SELECT nk_id_operador, min(fecha) AS first FROM d GROUP BY 1) x,
       generate_series(CAST(x.first AS TIMESTAMP), TIMESTAMP '2024-06-30 00:00:00', INTERVAL 1 DAY) s(day)
)
SELECT g.nk_id_operador, g.fecha,
       CAST(coalesce(sum(d.volumen_kb), 0) AS DECIMAL(22, 2)) AS volumen_7d,
       CAST(coalesce(sum(d.monto_sdr), 0) AS DECIMAL(20, 4)) AS monto_sdr_7d,
       CAST(count(d.fecha) AS INTEGER) AS n_active_days
FROM g LEFT JOIN d ON d.nk_id_operador = g.nk_id_operador AND d.fecha BETWEEN g.fecha - 6 AND g.fecha
GROUP BY 1, 2
