-- The tariff dimension of a full load.
SELECT * FROM dim_tarifa
