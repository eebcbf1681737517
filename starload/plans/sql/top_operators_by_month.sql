-- Ten carriers with the highest SDR charges per month, ties kept.
SELECT * FROM (
  SELECT anio_mes, nk_id_operador, monto_sdr, CAST(rank() OVER (PARTITION BY anio_mes ORDER BY monto_sdr DESC) AS INTEGER) AS rank
  FROM (
    SELECT c.anio_mes, o.nk_id_operador, CAST(sum(f.monto_sdr) AS DECIMAL(20, 4)) AS monto_sdr
    FROM fact_roaming f JOIN cal c ON c.sk_fecha = f.sk_fecha JOIN dim_operador o ON o.sk_operador = f.sk_operador
    WHERE f.sk_operador <> -1 AND f.sk_fecha <> -1
    GROUP BY 1, 2
  )
) WHERE rank <= 10
