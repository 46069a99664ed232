WITH lists AS (
    SELECT id_accidente, [trim(p, ' ') FOR p IN string_split(tracado_via, ';') IF trim(p, ' ') <> ''] AS pieces
    FROM ${stage_accidents}
)
SELECT id_accidente, generate_subscripts(pieces, 1)::INTEGER AS position, unnest(pieces) AS layout FROM lists
UNION ALL
SELECT id_accidente, NULL, NULL FROM lists WHERE coalesce(len(pieces), 0) = 0
