-- Indicator codes, labels, column names and core flags.
-- DuckDB SQL over the landing tables registered as views under their names.
SELECT code, label, regexp_replace(lower(trim(code)), '[ .]', '_', 'g') AS column_name,
       code IN ('SP.POP.TOTL', 'NY.GDP.PCAP.CD', 'SI.POV.GAPS', 'SP.DYN.LE00.IN', 'SE.SEC.ENRR', 'SI.POV.GINI', 'SL.UEM.TOTL.ZS', 'EN.ATM.CO2E.PC') AS is_core
FROM indicator_codes;
