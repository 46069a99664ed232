SELECT
    row_number() OVER (
        ORDER BY id, data_inversa, horario, dia_semana, uf, br, km, municipio, causa_acidente, tipo_acidente,
            classificacao_acidente, fase_dia, sentido_via, condicao_metereologica, tipo_pista, tracado_via, uso_solo,
            pessoas, mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos,
            latitude, longitude, regional, delegacia, uop
    ) AS id_accidente,
    *
FROM accidentes_raw
