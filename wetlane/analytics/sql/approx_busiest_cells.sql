SELECT lat_r, lon_r, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM ${stage_accidents}
WHERE lat_r IS NOT NULL AND lon_r IS NOT NULL
GROUP BY lat_r, lon_r
QUALIFY 1000 * estimate >= n_total
