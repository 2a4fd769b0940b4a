-- Each year's total emissions before and after the files of each quarter landed.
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
sums AS (
  SELECT l.path, sum(CASE WHEN regexp_full_match(fields[list_position(names, 'total')], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN CAST(fields[list_position(names, 'total')] AS DOUBLE) END) AS total
  FROM em_lines l JOIN em_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> '' GROUP BY l.path),
objects AS (
  SELECT path, CAST(date_trunc('quarter', updated_at) AS DATE) AS quarter
  FROM raw_objects WHERE path LIKE '%/climate_trace/global_emissions_%.csv'),
files AS (
  SELECT quarter, TRY_CAST(regexp_extract(path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS year, total
  FROM objects FULL JOIN sums USING (path)),
loads AS (
  SELECT quarter, year, count(*) AS new_files, sum(total) AS total FROM files GROUP BY ALL)
SELECT quarter, year, new_files, total_before, total_after
FROM (SELECT *,
        sum(total) OVER (PARTITION BY year ORDER BY quarter NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS total_before,
        sum(total) OVER (PARTITION BY year ORDER BY quarter NULLS FIRST) AS total_after
      FROM loads)
WHERE quarter IS NOT NULL;
