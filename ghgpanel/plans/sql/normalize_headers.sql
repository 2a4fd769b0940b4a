-- Each header field, its normal form and whether it collides within its header.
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
fields AS (
  SELECT path, CAST(generate_subscripts(raw_names, 1) AS INTEGER) AS position, unnest(raw_names) AS raw_name FROM f_headers)
SELECT path, position, raw_name, regexp_replace(lower(trim(raw_name)), '[ .]', '_', 'g') AS name,
       count(*) OVER (PARTITION BY path, regexp_replace(lower(trim(raw_name)), '[ .]', '_', 'g')) > 1 AS collides
FROM fields;
