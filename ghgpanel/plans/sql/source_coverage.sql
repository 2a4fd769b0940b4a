-- Which raw feeds exist for each requested year.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1995, 2025)),
found AS (
  SELECT TRY_CAST(regexp_extract(path, '/world_bank/world_bank_indicators_([0-9]+)\.csv$', 1) AS INTEGER) AS iy,
         TRY_CAST(regexp_extract(path, '/climate_trace/global_emissions_([0-9]+)\.csv$', 1) AS INTEGER) AS ey
  FROM raw_objects),
flags AS (
  SELECT y.year,
         EXISTS (SELECT 1 FROM found f WHERE f.iy = y.year) AS has_indicators,
         EXISTS (SELECT 1 FROM found f WHERE f.ey = y.year) AS has_emissions
  FROM years y)
SELECT year, has_indicators, has_emissions,
       CASE WHEN has_indicators AND has_emissions THEN 'both'
            WHEN has_indicators THEN 'indicators_only'
            WHEN has_emissions THEN 'emissions_only' ELSE 'none' END AS coverage
FROM flags;
