WITH merged AS ${upsert_accident_updates}
SELECT * EXCLUDE (id_accidente) FROM (WITH accidentes_raw AS (FROM merged) FROM ${build_accident_mart})
