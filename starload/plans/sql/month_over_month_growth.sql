-- Month-over-month change of each carrier's SDR charges.
WITH m AS (
  SELECT o.nk_id_operador, c.anio_mes, CAST(sum(f.monto_sdr) AS DECIMAL(20, 4)) AS monto_sdr
  FROM fact_roaming f JOIN cal c ON c.sk_fecha = f.sk_fecha JOIN dim_operador o ON o.sk_operador = f.sk_operador
  WHERE f.sk_operador <> -1 AND f.sk_fecha <> -1
  GROUP BY 1, 2
)
SELECT a.nk_id_operador, a.anio_mes, a.monto_sdr, CAST(coalesce(b.monto_sdr, 0) AS DECIMAL(20, 4)) AS prev_monto_sdr,
       CASE WHEN coalesce(b.monto_sdr, 0) <> 0 THEN CAST(a.monto_sdr - b.monto_sdr AS DOUBLE) / CAST(b.monto_sdr AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.nk_id_operador = a.nk_id_operador
  AND b.anio_mes = CASE WHEN a.anio_mes % 100 = 1 THEN a.anio_mes - 89 ELSE a.anio_mes - 1 END
