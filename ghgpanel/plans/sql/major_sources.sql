-- The fewest sources that make up half of each year's emissions.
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
    TRY_CAST(regexp_extract(l.path, '_([^_/]*)\.csv$', 1) AS INTEGER) AS file_year,
    fields[list_position(names, 'country')] AS country,
    fields[list_position(names, 'sector')] AS sector,
    fields[list_position(names, 'source_id')] AS source_id,
    fields[list_position(names, 'source_name')] AS source_name,
    fields[list_position(names, 'total')] AS total
  FROM em_lines l JOIN em_headers h USING (path)
  WHERE l.line_no > 1 AND trim(l.line) <> ''),
once AS (
  SELECT DISTINCT path, line, file_year AS year, NULLIF(country, '') AS country, NULLIF(sector, '') AS sector, NULLIF(source_name, '') AS source_name,
         CASE WHEN regexp_full_match(source_id, '[+-]?[0-9]+') THEN TRY_CAST(source_id AS BIGINT) END AS source_id,
         CASE WHEN regexp_full_match(total, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(total AS DOUBLE) END AS total
  FROM em_cells),
sources AS (
  SELECT year, source_id, max(struct_pack(country, sector, source_name)) AS named, sum(total) AS total
  FROM once WHERE source_id IS NOT NULL GROUP BY ALL HAVING sum(total) > 0),
ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(total) OVER w AS upto, sum(total) OVER (PARTITION BY year) AS year_total
  FROM sources WINDOW w AS (PARTITION BY year ORDER BY total DESC, source_id ROWS UNBOUNDED PRECEDING))
SELECT year, CAST(rank AS INTEGER) AS rank, source_id, named.country AS country, named.sector AS sector,
       named.source_name AS source_name, total, upto / year_total AS cumulative_share
FROM ranked WHERE (upto - total) / year_total < 0.5;
