SELECT
    id_accidente,
    round(try_cast(
        regexp_extract(replace(COLUMNS('itude$'), ',', '.'), '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$', 1)
        AS DECIMAL(10, 6)
    ), 2)::DECIMAL(7, 2)
FROM ${numbered_raw_accidents}
