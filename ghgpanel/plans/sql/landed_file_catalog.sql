-- Landed raw CSV objects with feed, year, size, time, header and data line count.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH f_lines AS (
  SELECT path, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM raw_lines ),
f_headers AS (
  SELECT path, fields AS raw_names,
         list_transform(fields, lambda x: regexp_replace(lower(trim(x)), '[ .]', '_', 'g')) AS names
  FROM f_lines WHERE line_no = 1),
counts AS (SELECT path, count(*) AS data_lines FROM raw_lines WHERE line_no > 1 AND trim(line) <> '' GROUP BY path)
SELECT o.path, CASE WHEN o.path LIKE '%/world_bank/%' THEN 'indicators' WHEN o.path LIKE '%/climate_trace/%' THEN 'emissions' END AS feed,
       TRY_CAST(regexp_extract(o.path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS file_year, o.bytes, o.updated_at,
       coalesce(h.names, []::VARCHAR[]) AS columns, coalesce(c.data_lines, 0) AS data_lines
FROM raw_objects o LEFT JOIN f_headers h USING (path) LEFT JOIN counts c USING (path)
WHERE o.path LIKE '%.csv' AND (o.path LIKE '%/world_bank/%' OR o.path LIKE '%/climate_trace/%');
