-- Full outer join of the indicator rows and the emission panel on country and year.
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
ind_lines AS (
  SELECT path, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM raw_lines WHERE path LIKE '%/world_bank/world_bank_indicators_%'),
ind_headers AS (
  SELECT path, fields AS raw_names,
         list_transform(fields, lambda x: regexp_replace(lower(trim(x)), '[ .]', '_', 'g')) AS names
  FROM ind_lines WHERE line_no = 1),
ind_cells AS (
  SELECT l.path, l.line_no, l.line,
    CASE WHEN l.path LIKE '%/world_bank/%' THEN 'indicators' WHEN l.path LIKE '%/climate_trace/%' THEN 'emissions' END AS feed,
    TRY_CAST(regexp_extract(l.path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS file_year,
    fields[list_position(names, 'country')] AS country, list_position(names, 'country') IS NOT NULL AS has_country,
    fields[list_position(names, 'year')] AS year, list_position(names, 'year') IS NOT NULL AS has_year,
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
indicators AS (
  SELECT NULLIF(country, '') AS country, file_year AS year,
    CASE WHEN regexp_full_match(sp_pop_totl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(sp_pop_totl AS DOUBLE) END AS sp_pop_totl,
    CASE WHEN regexp_full_match(ny_gdp_pcap_cd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(ny_gdp_pcap_cd AS DOUBLE) END AS ny_gdp_pcap_cd,
    CASE WHEN regexp_full_match(si_pov_gaps, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(si_pov_gaps AS DOUBLE) END AS si_pov_gaps,
    CASE WHEN regexp_full_match(sp_dyn_le00_in, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(sp_dyn_le00_in AS DOUBLE) END AS sp_dyn_le00_in,
    CASE WHEN regexp_full_match(se_sec_enrr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(se_sec_enrr AS DOUBLE) END AS se_sec_enrr,
    CASE WHEN regexp_full_match(si_pov_gini, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(si_pov_gini AS DOUBLE) END AS si_pov_gini,
    CASE WHEN regexp_full_match(sl_uem_totl_zs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(sl_uem_totl_zs AS DOUBLE) END AS sl_uem_totl_zs,
    CASE WHEN regexp_full_match(en_atm_co2e_pc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(en_atm_co2e_pc AS DOUBLE) END AS en_atm_co2e_pc,
    CASE WHEN regexp_full_match(extra_metric, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(extra_metric AS DOUBLE) END AS extra_metric,
    CASE WHEN regexp_full_match(sp_pop_totl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(sp_pop_totl AS DOUBLE) END * CASE WHEN regexp_full_match(en_atm_co2e_pc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(en_atm_co2e_pc AS DOUBLE) END AS total_emissions
  FROM ind_cells)
SELECT coalesce(i.country, p.country) AS country, coalesce(i.year, p.year) AS year, i.sp_pop_totl, i.ny_gdp_pcap_cd, i.si_pov_gaps, i.sp_dyn_le00_in, i.se_sec_enrr, i.si_pov_gini, i.sl_uem_totl_zs, i.en_atm_co2e_pc, i.extra_metric, i.total_emissions, p.co2, p.ch4, p.n2o, p.co2e_100yr, p.co2e_20yr, p.total, p.energy, p.energy_percent
FROM indicators i FULL OUTER JOIN panel p ON p.country = i.country AND p.year = i.year;
