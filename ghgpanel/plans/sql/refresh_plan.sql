-- Per requested year: feeds present, panels a refresh rewrites, combined and stale years.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH found AS (
  SELECT TRY_CAST(regexp_extract(path, '/world_bank/world_bank_indicators_([0-9]+)\.csv$', 1) AS INTEGER) AS iy,
         TRY_CAST(regexp_extract(path, '/climate_trace/global_emissions_([0-9]+)\.csv$', 1) AS INTEGER) AS ey
  FROM raw_objects),
data AS (
  SELECT DISTINCT path LIKE '%/world_bank/world_bank_indicators_%' AS ind,
         TRY_CAST(regexp_extract(path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS year
  FROM raw_lines
  WHERE line_no > 1 AND trim(line) <> ''
    AND (path LIKE '%/world_bank/world_bank_indicators_%' OR path LIKE '%/climate_trace/global_emissions_%')),
y AS (
  SELECT CAST(range AS INTEGER) AS year,
         range IN (SELECT iy FROM found WHERE iy IS NOT NULL) AS has_indicators,
         range IN (SELECT ey FROM found WHERE ey IS NOT NULL) AS has_emissions,
         range IN (SELECT year FROM data WHERE ind AND year IS NOT NULL) AS ind_data,
         range IN (SELECT year FROM data WHERE NOT ind AND year IS NOT NULL) AS em_data
  FROM range(1995, 2025))
SELECT year, has_indicators, has_emissions,
       CASE WHEN has_indicators AND has_emissions THEN 'both' WHEN has_indicators THEN 'indicators_only'
            WHEN has_emissions THEN 'emissions_only' ELSE 'none' END AS coverage,
       has_indicators AND ind_data AS processed_indicators,
       has_emissions AND em_data AS processed_emissions,
       has_indicators AND ind_data AND has_emissions AND em_data AS combined,
       has_indicators AND NOT ind_data AS stale_indicators,
       has_emissions AND NOT em_data AS stale_emissions
FROM y;
