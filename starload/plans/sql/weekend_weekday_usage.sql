-- Weekend against weekday usage per month.
SELECT c.anio_mes, c.es_fin_semana, count(*) AS n_facts, count(DISTINCT f.sk_fecha) AS n_days,
       CAST(sum(f.volumen_kb) AS DECIMAL(22, 2)) AS volumen_kb, CAST(sum(f.duracion_min) AS DECIMAL(18, 2)) AS duracion_min,
       CAST(sum(f.monto_sdr) AS DECIMAL(20, 4)) AS monto_sdr
FROM fact_roaming f JOIN cal c ON c.sk_fecha = f.sk_fecha
WHERE f.sk_fecha <> -1
GROUP BY 1, 2
