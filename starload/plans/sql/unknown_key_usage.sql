-- Facts keyed to unknown members, per fact table and key column.
SELECT 'fact_roaming' AS fact_table, k AS key_column, n_facts, amount_sdr FROM (
  SELECT 'sk_fecha' AS k, count(*) FILTER (WHERE sk_fecha = -1) AS n_facts, CAST(coalesce(sum(monto_sdr) FILTER (WHERE sk_fecha = -1), 0) AS DECIMAL(22, 4)) AS amount_sdr FROM fact_roaming
  UNION ALL SELECT 'sk_operador', count(*) FILTER (WHERE sk_operador = -1), CAST(coalesce(sum(monto_sdr) FILTER (WHERE sk_operador = -1), 0) AS DECIMAL(22, 4)) FROM fact_roaming
  UNION ALL SELECT 'sk_tarifa', count(*) FILTER (WHERE sk_tarifa = -1), CAST(coalesce(sum(monto_sdr) FILTER (WHERE sk_tarifa = -1), 0) AS DECIMAL(22, 4)) FROM fact_roaming
  UNION ALL SELECT 'sk_tasa', count(*) FILTER (WHERE sk_tasa = -1), CAST(coalesce(sum(monto_sdr) FILTER (WHERE sk_tasa = -1), 0) AS DECIMAL(22, 4)) FROM fact_roaming
)
UNION ALL
SELECT 'fact_envio_tap', k, n_facts, amount_sdr FROM (
  SELECT 'sk_fecha_creacion' AS k, count(*) FILTER (WHERE sk_fecha_creacion = -1) AS n_facts, CAST(coalesce(sum(monto_total_sdr) FILTER (WHERE sk_fecha_creacion = -1), 0) AS DECIMAL(22, 4)) AS amount_sdr FROM fact_envio_tap
  UNION ALL SELECT 'sk_fecha_envio', count(*) FILTER (WHERE sk_fecha_envio = -1), CAST(coalesce(sum(monto_total_sdr) FILTER (WHERE sk_fecha_envio = -1), 0) AS DECIMAL(22, 4)) FROM fact_envio_tap
  UNION ALL SELECT 'sk_operador', count(*) FILTER (WHERE sk_operador = -1), CAST(coalesce(sum(monto_total_sdr) FILTER (WHERE sk_operador = -1), 0) AS DECIMAL(22, 4)) FROM fact_envio_tap
)
