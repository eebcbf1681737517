-- Share of each carrier's SDR charges by traffic type.
SELECT nk_id_operador, tipo_trafico, n_facts, monto_sdr,
       CASE WHEN sum(monto_sdr) OVER (PARTITION BY nk_id_operador) <> 0
            THEN CAST(monto_sdr AS DOUBLE) / CAST(sum(monto_sdr) OVER (PARTITION BY nk_id_operador) AS DOUBLE) END AS share
FROM (
  SELECT o.nk_id_operador, t.tipo_trafico, count(*) AS n_facts, CAST(sum(f.monto_sdr) AS DECIMAL(20, 4)) AS monto_sdr
  FROM fact_roaming f JOIN dim_operador o ON o.sk_operador = f.sk_operador JOIN dim_tarifa t ON t.sk_tarifa = f.sk_tarifa
  GROUP BY 1, 2
)
