-- Each country's share of the month's SDR charges.
SELECT anio_mes, nombre_pais, monto_sdr,
       CASE WHEN sum(monto_sdr) OVER (PARTITION BY anio_mes) <> 0
            THEN CAST(monto_sdr AS DOUBLE) / CAST(sum(monto_sdr) OVER (PARTITION BY anio_mes) AS DOUBLE) END AS share
FROM (
  SELECT c.anio_mes, o.nombre_pais, CAST(sum(f.monto_sdr) AS DECIMAL(20, 4)) AS monto_sdr
  FROM fact_roaming f JOIN cal c ON c.sk_fecha = f.sk_fecha JOIN dim_operador o ON o.sk_operador = f.sk_operador
  WHERE f.sk_fecha <> -1
  GROUP BY 1, 2
)
