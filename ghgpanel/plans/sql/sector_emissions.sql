-- Total emissions and distinct sources by country, year and sector.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH em_lines AS (
  SELECT path, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM raw_lines WHERE path LIKE '%/climate_trace/global_emissions_%'),
em_headers AS (
  SELECT path, fields AS raw_names,
         list_transform(fields, lambda x: regexp_replace(lower(trim(x)), '[ .]', '_', 'g')) AS names
  FROM em_lines WHERE line_no = 1),
em_cells AS (
  SELECT l.path, l.line_no, l.line,
    CASE WHEN l.path LIKE '%/world_bank/%' THEN 'indicators' WHEN l.path LIKE '%/climate_trace/%' THEN 'emissions' END AS feed,
    TRY_CAST(regexp_extract(l.path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS file_year,
    fields[list_position(names, 'country')] AS country, list_position(names, 'country') IS NOT NULL AS has_country,
    fields[list_position(names, 'sector')] AS sector, list_position(names, 'sector') IS NOT NULL AS has_sector,
    fields[list_position(names, 'source_id')] AS source_id, list_position(names, 'source_id') IS NOT NULL AS has_source_id,
    fields[list_position(names, 'total')] AS total, list_position(names, 'total') IS NOT NULL AS has_total
  FROM em_lines l JOIN em_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> '')
SELECT NULLIF(country, '') AS country, file_year AS year, NULLIF(sector, '') AS sector, sum(CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(total AS DOUBLE) END) AS total, count(DISTINCT CASE WHEN regexp_full_match(source_id, '[+-]?[0-9]+') THEN TRY_CAST(source_id AS BIGINT) END) AS sources
FROM em_cells GROUP BY ALL;
