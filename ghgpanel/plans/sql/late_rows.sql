-- Data lines whose year cell names another year than their file.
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
f_cells AS (
  SELECT l.path, l.line_no, l.line,
    CASE WHEN l.path LIKE '%/world_bank/%' THEN 'indicators' WHEN l.path LIKE '%/climate_trace/%' THEN 'emissions' END AS feed,
    TRY_CAST(regexp_extract(l.path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS file_year,
    fields[list_position(names, 'country')] AS country, list_position(names, 'country') IS NOT NULL AS has_country,
    fields[list_position(names, 'year')] AS year, list_position(names, 'year') IS NOT NULL AS has_year
  FROM f_lines l JOIN f_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> '')
SELECT path, line_no, feed, file_year, CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year_cell FROM f_cells
WHERE feed IS NOT NULL AND has_year AND CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END <> file_year;
