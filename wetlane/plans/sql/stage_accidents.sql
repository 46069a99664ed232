WITH pointed AS (
    SELECT * REPLACE (
        replace(km, ',', '.') AS km, replace(latitude, ',', '.') AS latitude, replace(longitude, ',', '.') AS longitude
    )
    FROM ${numbered_raw_accidents}
), numerals AS (
    SELECT
        id_accidente,
        regexp_extract(
            COLUMNS('^(km|latitude|longitude|pessoas|mortos|feridos.*|ilesos|ignorados|veiculos)$'),
            '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$',
            1
        )
    FROM pointed
), numbers AS (
    SELECT
        id_accidente,
        try_cast(km AS DECIMAL(10, 3)) AS km,
        nullif(nullif(try_cast(COLUMNS('itude$') AS DOUBLE), 'inf'), '-inf'),
        try_cast(round(try_cast(COLUMNS(* EXCLUDE (id_accidente, km, latitude, longitude)) AS DOUBLE)) AS INTEGER)
    FROM numerals
)
SELECT
    id_accidente,
    id AS id_origen,
    CASE WHEN trim(data_inversa, ' ') >= '0001'
        THEN try_cast(regexp_extract(data_inversa, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) END AS data_inversa,
    dia_semana,
    nullif(regexp_extract(horario, '^ *(([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1), '') AS horario,
    fase_dia, uf, municipio, br, n.km, n.latitude, n.longitude,
    round(n.latitude * 100) / 100 + 0 AS lat_r,
    round(n.longitude * 100) / 100 + 0 AS lon_r,
    causa_acidente, tipo_acidente,
    nullif(classificacao_acidente, 'NA') AS classificacao_acidente,
    sentido_via, tipo_pista, tracado_via, uso_solo,
    n.pessoas, n.mortos, n.feridos_leves, n.feridos_graves, n.ilesos, n.ignorados, n.feridos, n.veiculos,
    condicao_metereologica, regional, delegacia, uop
FROM pointed JOIN numbers n USING (id_accidente)
