-- The exchange-rate dimension of a full load.
SELECT * FROM dim_tasa_cambio
