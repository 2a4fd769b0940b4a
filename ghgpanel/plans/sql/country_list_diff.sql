-- Codes that only one feed's country list has.
-- DuckDB SQL over the landing tables registered as views under their names.
WITH icodes AS (
  SELECT DISTINCT json_extract_string(e, '$.id') AS code
  FROM (SELECT unnest(json_extract(body, '$[1]')::JSON[]) AS e FROM indicator_responses
        WHERE endpoint = 'countries' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'
          AND coalesce(try(json_type(json_extract(body, '$[1]'))), '') = 'ARRAY')),
ecodes AS (
  SELECT DISTINCT json_extract_string(e, '$.alpha3') AS code
  FROM (SELECT unnest(body::JSON[]) AS e FROM emission_responses
        WHERE endpoint = 'definitions/countries' AND status = 200 AND coalesce(try(json_type(body)), '') = 'ARRAY'))
SELECT code, code IN (SELECT code FROM icodes WHERE code IS NOT NULL) AS in_indicator_list,
       code IN (SELECT code FROM ecodes WHERE code IS NOT NULL) AS in_emission_list
FROM (SELECT code FROM icodes UNION SELECT code FROM ecodes) WHERE code IS NOT NULL
  AND (code IN (SELECT code FROM icodes WHERE code IS NOT NULL)) <> (code IN (SELECT code FROM ecodes WHERE code IS NOT NULL));
