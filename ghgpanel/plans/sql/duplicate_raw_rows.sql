-- Data lines repeated within one raw file.
-- DuckDB SQL over the landing tables registered as views under their names.
SELECT path, line, count(*) AS copies FROM raw_lines
WHERE line_no > 1 AND line <> '' GROUP BY ALL HAVING count(*) > 1;
