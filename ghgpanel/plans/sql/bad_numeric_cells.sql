-- Non-empty measure cells of the raw files that are not numerals.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH em_lines AS (
  SELECT path, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM raw_lines WHERE path LIKE '%/climate_trace/%'),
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
    fields[list_position(names, 'energy')] AS energy, list_position(names, 'energy') IS NOT NULL AS has_energy,
    fields[list_position(names, 'pm25')] AS pm25, list_position(names, 'pm25') IS NOT NULL AS has_pm25
  FROM em_lines l JOIN em_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> ''),
ind_lines AS (
  SELECT path, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM raw_lines WHERE path LIKE '%/world_bank/%'),
ind_headers AS (
  SELECT path, fields AS raw_names,
         list_transform(fields, lambda x: regexp_replace(lower(trim(x)), '[ .]', '_', 'g')) AS names
  FROM ind_lines WHERE line_no = 1),
ind_cells AS (
  SELECT l.path, l.line_no, l.line,
    CASE WHEN l.path LIKE '%/world_bank/%' THEN 'indicators' WHEN l.path LIKE '%/climate_trace/%' THEN 'emissions' END AS feed,
    TRY_CAST(regexp_extract(l.path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS file_year,
    fields[list_position(names, 'country')] AS country, list_position(names, 'country') IS NOT NULL AS has_country,
    fields[list_position(names, 'sp_pop_totl')] AS sp_pop_totl, list_position(names, 'sp_pop_totl') IS NOT NULL AS has_sp_pop_totl,
    fields[list_position(names, 'ny_gdp_pcap_cd')] AS ny_gdp_pcap_cd, list_position(names, 'ny_gdp_pcap_cd') IS NOT NULL AS has_ny_gdp_pcap_cd,
    fields[list_position(names, 'si_pov_gaps')] AS si_pov_gaps, list_position(names, 'si_pov_gaps') IS NOT NULL AS has_si_pov_gaps,
    fields[list_position(names, 'sp_dyn_le00_in')] AS sp_dyn_le00_in, list_position(names, 'sp_dyn_le00_in') IS NOT NULL AS has_sp_dyn_le00_in,
    fields[list_position(names, 'se_sec_enrr')] AS se_sec_enrr, list_position(names, 'se_sec_enrr') IS NOT NULL AS has_se_sec_enrr,
    fields[list_position(names, 'si_pov_gini')] AS si_pov_gini, list_position(names, 'si_pov_gini') IS NOT NULL AS has_si_pov_gini,
    fields[list_position(names, 'sl_uem_totl_zs')] AS sl_uem_totl_zs, list_position(names, 'sl_uem_totl_zs') IS NOT NULL AS has_sl_uem_totl_zs,
    fields[list_position(names, 'en_atm_co2e_pc')] AS en_atm_co2e_pc, list_position(names, 'en_atm_co2e_pc') IS NOT NULL AS has_en_atm_co2e_pc,
    fields[list_position(names, 'extra_metric')] AS extra_metric, list_position(names, 'extra_metric') IS NOT NULL AS has_extra_metric
  FROM ind_lines l JOIN ind_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> ''),
pairs AS (
SELECT path, line_no, unnest(['co2', 'ch4', 'n2o', 'co2e_100yr', 'co2e_20yr', 'total', 'energy', 'pm25']) AS "column", unnest([co2, ch4, n2o, co2e_100yr, co2e_20yr, total, energy, pm25]) AS cell FROM em_cells
UNION ALL
SELECT path, line_no, unnest(['sp_pop_totl', 'ny_gdp_pcap_cd', 'si_pov_gaps', 'sp_dyn_le00_in', 'se_sec_enrr', 'si_pov_gini', 'sl_uem_totl_zs', 'en_atm_co2e_pc', 'extra_metric']) AS "column", unnest([sp_pop_totl, ny_gdp_pcap_cd, si_pov_gaps, sp_dyn_le00_in, se_sec_enrr, si_pov_gini, sl_uem_totl_zs, en_atm_co2e_pc, extra_metric]) AS cell FROM ind_cells)
SELECT path, line_no, "column", cell FROM pairs WHERE cell IS NOT NULL AND cell <> '' AND NOT regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?');
