-- Monthly settlement per carrier, with USD at the attached rate.
SELECT c.anio_mes, o.nk_id_operador,
       CAST(sum(f.monto_sdr) AS DECIMAL(20, 4)) AS monto_sdr, CAST(sum(f.monto_local_usd) AS DECIMAL(20, 4)) AS monto_local_usd,
       CAST(round(coalesce(sum(CASE WHEN r.moneda_destino = 'USD' THEN CAST(f.monto_sdr AS DECIMAL(38, 10)) * r.factor_cambio END), 0), 4) AS DECIMAL(24, 4)) AS usd_at_rate,
       CAST(count(*) FILTER (WHERE r.moneda_destino <> 'USD') AS BIGINT) AS n_unrated
FROM fact_roaming f
JOIN cal c ON c.sk_fecha = f.sk_fecha
JOIN dim_operador o ON o.sk_operador = f.sk_operador
JOIN dim_tasa_cambio r ON r.sk_tasa = f.sk_tasa
GROUP BY 1, 2
