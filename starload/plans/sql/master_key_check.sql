-- Natural keys that collide after cleaning within one master extract.
WITH p AS (
  SELECT DISTINCT * FROM (SELECT upper(regexp_replace(id_pais, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS k,
                                 upper(regexp_replace(nombre_pais, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS a,
                                 upper(regexp_replace(prefijo_telefonico, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS b FROM pais)
), pn AS (
  SELECT upper(regexp_replace(id_pais, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS k, count(*) AS n FROM pais GROUP BY 1
), o AS (
  SELECT fecha_extraccion, upper(regexp_replace(id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS k,
         upper(regexp_replace(nombre_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS a,
         upper(regexp_replace(status, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS b,
         upper(regexp_replace(id_pais, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS c
  FROM operadores
), t AS (
  SELECT fecha_extraccion, CAST(id_tarifa AS VARCHAR) AS k,
         upper(regexp_replace(tipo_trafico, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS a,
         costo_unidad, upper(regexp_replace(moneda, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS b,
         fecha_inicio_vigencia, fecha_fin_vigencia
  FROM tarifas
), r AS (
  SELECT CAST(id_tasa AS VARCHAR) AS k,
         upper(regexp_replace(moneda_origen, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS a,
         upper(regexp_replace(moneda_destino, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS b,
         factor_cambio, fecha_desde, fecha_hasta
  FROM tasa_de_cambio
)
SELECT 'pais' AS table_name, CAST(NULL AS DATE) AS fecha_extraccion, pn.k AS natural_key, pn.n AS n_rows,
       (SELECT count(*) FROM p WHERE p.k IS NOT DISTINCT FROM pn.k) AS n_variants
FROM pn WHERE pn.n > 1
UNION ALL
SELECT 'operadores', fecha_extraccion, k, count(*), count(DISTINCT (a, b, c)) FROM o GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'tarifas', fecha_extraccion, k, count(*), count(DISTINCT (a, costo_unidad, b, fecha_inicio_vigencia, fecha_fin_vigencia)) FROM t GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'tasa_de_cambio', CAST(NULL AS DATE), k, count(*), count(DISTINCT (a, b, factor_cambio, fecha_desde, fecha_hasta)) FROM r GROUP BY 3 HAVING count(*) > 1
