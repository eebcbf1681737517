-- Files, files sent and hours to send per carrier and creation month.
WITH r AS (SELECT DISTINCT * FROM byte_envio_tap_log),
c AS (
  SELECT *, upper(regexp_replace(id_operador, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS cid,
         upper(regexp_replace(estado_envio, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g')) AS cstatus
  FROM r
), ids AS (
  SELECT nombre_archivo, cid FROM (SELECT nombre_archivo, cid, count(*) AS n FROM c GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY nombre_archivo ORDER BY n DESC, cid ASC NULLS FIRST) = 1
), files AS (
  SELECT i.cid AS id_operador, a.fecha_creacion, a.sent_at,
         CAST(epoch_us(a.sent_at) - epoch_us(a.fecha_creacion) AS DOUBLE) / 3600000000.0 AS delay_hours
  FROM (SELECT nombre_archivo, min(fecha_creacion) AS fecha_creacion, min(fecha_envio_ftp) FILTER (WHERE cstatus = 'ENV') AS sent_at
        FROM c GROUP BY 1) a JOIN ids i USING (nombre_archivo)
)
SELECT id_operador, CAST(year(fecha_creacion) * 100 + month(fecha_creacion) AS INTEGER) AS anio_mes, count(*) AS n_files,
       count(sent_at) AS n_sent, avg(delay_hours) AS avg_delay_hours, max(delay_hours) AS max_delay_hours
FROM files WHERE fecha_creacion IS NOT NULL
GROUP BY 1, 2
