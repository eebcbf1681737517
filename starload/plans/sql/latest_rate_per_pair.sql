-- Newest row per raw currency pair: latest start (null first), ties to the highest id.
SELECT id_tasa, moneda_origen, moneda_destino, factor_cambio, fecha_desde, fecha_hasta
FROM tasa_de_cambio
QUALIFY row_number() OVER (PARTITION BY moneda_origen, moneda_destino ORDER BY fecha_desde DESC NULLS FIRST, id_tasa DESC) = 1
