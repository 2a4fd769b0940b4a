-- Country-years whose energy share is below 0 or above 100 percent.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH em_lines AS (
  SELECT path, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM raw_lines WHERE path LIKE '%/climate_trace/global_emissions_%'),
em_headers AS (
  SELECT path, list_transform(fields, lambda x: regexp_replace(lower(trim(x)), '[ .]', '_', 'g')) AS names
  FROM em_lines WHERE line_no = 1),
em_cells AS (
  SELECT l.path, l.line_no,
    TRY_CAST(regexp_extract(l.path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS file_year,
    fields[list_position(names, 'country')] AS country,
    fields[list_position(names, 'co2')] AS co2,
    fields[list_position(names, 'ch4')] AS ch4,
    fields[list_position(names, 'n2o')] AS n2o,
    fields[list_position(names, 'co2e_100yr')] AS co2e_100yr,
    fields[list_position(names, 'co2e_20yr')] AS co2e_20yr,
    fields[list_position(names, 'total')] AS total,
    fields[list_position(names, 'energy')] AS energy
  FROM em_lines l JOIN em_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> ''),
em_panel AS (
  SELECT NULLIF(country, '') AS country, file_year AS year,
    sum(CASE WHEN regexp_full_match(co2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2 AS DOUBLE) END) AS co2,
    sum(CASE WHEN regexp_full_match(ch4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(ch4 AS DOUBLE) END) AS ch4,
    sum(CASE WHEN regexp_full_match(n2o, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n2o AS DOUBLE) END) AS n2o,
    sum(CASE WHEN regexp_full_match(co2e_100yr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2e_100yr AS DOUBLE) END) AS co2e_100yr,
    sum(CASE WHEN regexp_full_match(co2e_20yr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2e_20yr AS DOUBLE) END) AS co2e_20yr,
    sum(CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(total AS DOUBLE) END) AS total,
    sum(CASE WHEN regexp_full_match(energy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(energy AS DOUBLE) END) AS energy
  FROM em_cells GROUP BY ALL),
panel AS (
  SELECT *, energy / NULLIF(total, 0) * 100 AS energy_percent FROM em_panel)
SELECT country, year, energy, total, energy_percent FROM panel
WHERE energy_percent < 0 OR energy_percent > 100;
