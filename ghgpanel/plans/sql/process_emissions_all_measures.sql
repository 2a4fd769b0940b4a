-- Each emission file summed alone per country and year over every measure it has.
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
    fields[list_position(names, 'year')] AS year, list_position(names, 'year') IS NOT NULL AS has_year,
    fields[list_position(names, 'co2')] AS co2, list_position(names, 'co2') IS NOT NULL AS has_co2,
    fields[list_position(names, 'ch4')] AS ch4, list_position(names, 'ch4') IS NOT NULL AS has_ch4,
    fields[list_position(names, 'n2o')] AS n2o, list_position(names, 'n2o') IS NOT NULL AS has_n2o,
    fields[list_position(names, 'co2e_100yr')] AS co2e_100yr, list_position(names, 'co2e_100yr') IS NOT NULL AS has_co2e_100yr,
    fields[list_position(names, 'co2e_20yr')] AS co2e_20yr, list_position(names, 'co2e_20yr') IS NOT NULL AS has_co2e_20yr,
    fields[list_position(names, 'total')] AS total, list_position(names, 'total') IS NOT NULL AS has_total,
    fields[list_position(names, 'energy')] AS energy, list_position(names, 'energy') IS NOT NULL AS has_energy,
    fields[list_position(names, 'pm25')] AS pm25, list_position(names, 'pm25') IS NOT NULL AS has_pm25
  FROM em_lines l JOIN em_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> ''),
typed AS (
  SELECT path, NULLIF(country, '') AS country, CASE WHEN has_year THEN CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END ELSE file_year END AS year,
    CASE WHEN regexp_full_match(co2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2 AS DOUBLE) END AS co2, has_co2,
    CASE WHEN regexp_full_match(ch4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(ch4 AS DOUBLE) END AS ch4, has_ch4,
    CASE WHEN regexp_full_match(n2o, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n2o AS DOUBLE) END AS n2o, has_n2o,
    CASE WHEN regexp_full_match(co2e_100yr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2e_100yr AS DOUBLE) END AS co2e_100yr, has_co2e_100yr,
    CASE WHEN regexp_full_match(co2e_20yr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2e_20yr AS DOUBLE) END AS co2e_20yr, has_co2e_20yr,
    CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(total AS DOUBLE) END AS total, has_total,
    CASE WHEN regexp_full_match(energy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(energy AS DOUBLE) END AS energy, has_energy,
    CASE WHEN regexp_full_match(pm25, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(pm25 AS DOUBLE) END AS pm25, has_pm25
  FROM em_cells)
SELECT path, country, year, CASE WHEN bool_or(has_co2) THEN coalesce(sum(co2), 0) END AS co2, CASE WHEN bool_or(has_ch4) THEN coalesce(sum(ch4), 0) END AS ch4, CASE WHEN bool_or(has_n2o) THEN coalesce(sum(n2o), 0) END AS n2o, CASE WHEN bool_or(has_co2e_100yr) THEN coalesce(sum(co2e_100yr), 0) END AS co2e_100yr, CASE WHEN bool_or(has_co2e_20yr) THEN coalesce(sum(co2e_20yr), 0) END AS co2e_20yr, CASE WHEN bool_or(has_total) THEN coalesce(sum(total), 0) END AS total, CASE WHEN bool_or(has_energy) THEN coalesce(sum(energy), 0) END AS energy, CASE WHEN bool_or(has_pm25) THEN coalesce(sum(pm25), 0) END AS pm25
FROM typed WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY path, country, year;
