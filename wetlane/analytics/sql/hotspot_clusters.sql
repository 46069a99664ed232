WITH RECURSIVE dense AS (
    SELECT lat_r, lon_r, count(*) AS accidents, row_number() OVER (ORDER BY lat_r, lon_r) AS cell
    FROM ${stage_accidents}
    WHERE lat_r IS NOT NULL AND lon_r IS NOT NULL
    GROUP BY lat_r, lon_r
    HAVING count(*) >= 5
), touching AS (
    SELECT a.cell AS here, b.cell AS there
    FROM dense a JOIN dense b ON abs(a.lat_r - b.lat_r) < 0.015 AND abs(a.lon_r - b.lon_r) < 0.015
), reached (cell, other) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT cell, there FROM reached JOIN touching ON here = other
)
SELECT
    d.lat_r, d.lon_r, d.accidents,
    arg_min(o.lat_r, other) AS hotspot_lat,
    arg_min(o.lon_r, other) AS hotspot_lon,
    count(*) AS hotspot_cells,
    sum(o.accidents)::BIGINT AS hotspot_accidents
FROM dense d JOIN reached USING (cell) JOIN dense o ON o.cell = other
GROUP BY ALL
