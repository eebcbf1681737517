-- The operator dimension of a full load.
SELECT * FROM dim_operador
