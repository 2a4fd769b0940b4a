-- Planned indicator calls per core indicator and year.
-- DuckDB SQL over the landing tables registered as views under their names.
SELECT code AS indicator, CAST(y.range AS INTEGER) AS year,
       'countries/all/indicators/' || code AS path,
       'date=' || CAST(y.range AS VARCHAR) || '&format=json&per_page=400' AS query
FROM indicator_codes, range(1995, 2025) AS y
WHERE code IN ('SP.POP.TOTL', 'NY.GDP.PCAP.CD', 'SI.POV.GAPS', 'SP.DYN.LE00.IN', 'SE.SEC.ENRR', 'SI.POV.GINI', 'SL.UEM.TOTL.ZS', 'EN.ATM.CO2E.PC');
