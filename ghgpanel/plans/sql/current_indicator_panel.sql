-- One current wide row per country and year from the newest valid values.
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
w AS (SELECT country, year,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'SP.POP.TOTL') AS sp_pop_totl,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'NY.GDP.PCAP.CD') AS ny_gdp_pcap_cd,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'SI.POV.GAPS') AS si_pov_gaps,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'SP.DYN.LE00.IN') AS sp_dyn_le00_in,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'SE.SEC.ENRR') AS se_sec_enrr,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'SI.POV.GINI') AS si_pov_gini,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'SL.UEM.TOTL.ZS') AS sl_uem_totl_zs,
       arg_max(value, struct_pack(t := fetched_at, f := fetch_id, p := pos)) FILTER (WHERE indicator = 'EN.ATM.CO2E.PC') AS en_atm_co2e_pc
FROM valid WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.PCAP.CD', 'SI.POV.GAPS', 'SP.DYN.LE00.IN', 'SE.SEC.ENRR', 'SI.POV.GINI', 'SL.UEM.TOTL.ZS', 'EN.ATM.CO2E.PC') GROUP BY country, year)
SELECT country, year, sp_pop_totl, ny_gdp_pcap_cd, si_pov_gaps, sp_dyn_le00_in, se_sec_enrr, si_pov_gini, sl_uem_totl_zs, en_atm_co2e_pc, sp_pop_totl * en_atm_co2e_pc AS total_emissions FROM w;
