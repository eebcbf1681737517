-- Billing per month, partner country and traffic type over the full-load star.
SELECT c.anio_mes, o.nombre_pais, t.tipo_trafico, count(*) AS n_facts,
       CAST(sum(f.volumen_kb) AS DECIMAL(22, 2)) AS volumen_kb, CAST(sum(f.duracion_min) AS DECIMAL(18, 2)) AS duracion_min,
       CAST(sum(f.monto_sdr) AS DECIMAL(20, 4)) AS monto_sdr, CAST(sum(f.monto_local_usd) AS DECIMAL(20, 4)) AS monto_local_usd,
       CAST(sum(f.cantidad_eventos) AS BIGINT) AS cantidad_eventos
FROM fact_roaming f
JOIN cal c ON c.sk_fecha = f.sk_fecha
JOIN dim_operador o ON o.sk_operador = f.sk_operador
JOIN dim_tarifa t ON t.sk_tarifa = f.sk_tarifa
GROUP BY 1, 2, 3
