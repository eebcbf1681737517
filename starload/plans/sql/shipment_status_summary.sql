-- TAP attempts per carrier, creation month and cleaned status.
SELECT o.nk_id_operador, c.anio_mes, f.estado_envio, count(*) AS n_attempts,
       CAST(sum(f.cantidad_cdrs_incluidos) AS BIGINT) AS cantidad_cdrs, CAST(sum(f.monto_total_sdr) AS DECIMAL(22, 4)) AS monto_total_sdr
FROM fact_envio_tap f JOIN cal c ON c.sk_fecha = f.sk_fecha_creacion JOIN dim_operador o ON o.sk_operador = f.sk_operador
GROUP BY 1, 2, 3
