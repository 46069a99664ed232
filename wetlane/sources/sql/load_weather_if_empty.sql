SELECT target, loaded, (SELECT count(*) FROM clima_raw) AS n_rows
FROM (VALUES ('missing', true), ('empty', true), ('filled', false)) AS targets (target, loaded)
