SELECT 'accidentes_raw' AS table_name, *
FROM accidentes_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'clima_raw', *
FROM clima_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
