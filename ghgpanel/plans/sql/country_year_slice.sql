-- Population, CO2 per person, implied total emissions, CO2, N2O and energy share where both feeds report.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH calls AS (SELECT DISTINCT ON (fetch_id) * FROM indicator_responses
  WHERE endpoint = 'indicator' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'),
lists AS (
  SELECT fetch_id, run_id, indicator, year, fetched_at, json_extract(body, '$[1]')::JSON[] AS items
  FROM calls WHERE coalesce(try(json_type(json_extract(body, '$[1]'))), '') = 'ARRAY'),
items AS (
  SELECT fetch_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, run_id, indicator, year, fetched_at,
         unnest(items) AS item
  FROM lists),
obs AS (
  SELECT fetch_id, pos, run_id, indicator, year,
         json_extract_string(item, '$.countryiso3code') AS country,
         CASE WHEN regexp_full_match(json_extract_string(item, '$.value'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(item, '$.value') AS DOUBLE) END AS value, fetched_at
  FROM items),
valid AS (SELECT * FROM obs WHERE value IS NOT NULL AND country IS NOT NULL AND country <> ''),
em_lines AS (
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
    fields[list_position(names, 'co2')] AS co2, list_position(names, 'co2') IS NOT NULL AS has_co2,
    fields[list_position(names, 'ch4')] AS ch4, list_position(names, 'ch4') IS NOT NULL AS has_ch4,
    fields[list_position(names, 'n2o')] AS n2o, list_position(names, 'n2o') IS NOT NULL AS has_n2o,
    fields[list_position(names, 'co2e_100yr')] AS co2e_100yr, list_position(names, 'co2e_100yr') IS NOT NULL AS has_co2e_100yr,
    fields[list_position(names, 'co2e_20yr')] AS co2e_20yr, list_position(names, 'co2e_20yr') IS NOT NULL AS has_co2e_20yr,
    fields[list_position(names, 'total')] AS total, list_position(names, 'total') IS NOT NULL AS has_total,
    fields[list_position(names, 'energy')] AS energy, list_position(names, 'energy') IS NOT NULL AS has_energy
  FROM em_lines l JOIN em_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> ''),
panel AS (
  SELECT NULLIF(country, '') AS country, file_year AS year,
    sum(CASE WHEN regexp_full_match(co2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2 AS DOUBLE) END) AS co2,
    sum(CASE WHEN regexp_full_match(ch4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(ch4 AS DOUBLE) END) AS ch4,
    sum(CASE WHEN regexp_full_match(n2o, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(n2o AS DOUBLE) END) AS n2o,
    sum(CASE WHEN regexp_full_match(co2e_100yr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2e_100yr AS DOUBLE) END) AS co2e_100yr,
    sum(CASE WHEN regexp_full_match(co2e_20yr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(co2e_20yr AS DOUBLE) END) AS co2e_20yr,
    sum(CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(total AS DOUBLE) END) AS total,
    sum(CASE WHEN regexp_full_match(energy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(energy AS DOUBLE) END) AS energy,
    sum(CASE WHEN regexp_full_match(energy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(energy AS DOUBLE) END) / NULLIF(sum(CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(total AS DOUBLE) END), 0) * 100 AS energy_percent
  FROM em_cells GROUP BY ALL),
i AS (
  SELECT country, year,
         arg_min(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'SP.POP.TOTL') AS sp_pop_totl,
         arg_min(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'EN.ATM.CO2E.PC') AS en_atm_co2e_pc
  FROM valid WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.PCAP.CD', 'SI.POV.GAPS', 'SP.DYN.LE00.IN', 'SE.SEC.ENRR', 'SI.POV.GINI', 'SL.UEM.TOTL.ZS', 'EN.ATM.CO2E.PC') GROUP BY country, year)
SELECT i.country, i.year, sp_pop_totl, en_atm_co2e_pc, sp_pop_totl * en_atm_co2e_pc AS total_emissions, p.co2, p.n2o, p.energy_percent
FROM i JOIN panel p ON p.country = i.country AND p.year = i.year;
