-- Earlier-design operator dimension of the latest extract.
WITH r AS (
  SELECT DISTINCT
         upper(regexp_replace(o.id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS nk_id_operador,
         coalesce(o.nombre_operador, 'Desconocido') AS nombre_operador,
         upper(regexp_replace(coalesce(o.status, 'INACTIVO'), '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS status,
         upper(regexp_replace(o.id_pais, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS nk_id_pais,
         coalesce(p.nombre_pais, 'Desconocido') AS nombre_pais,
         coalesce(p.prefijo_telefonico, 'N/A') AS prefijo_telefonico
  FROM operadores o LEFT JOIN pais p ON p.id_pais = o.id_pais
  WHERE o.fecha_extraccion = (SELECT max(fecha_extraccion) FROM operadores) AND o.id_pais IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY nk_id_operador, nombre_operador, status, nk_id_pais, nombre_pais, prefijo_telefonico) AS INTEGER) AS sk_operador, *
FROM r
