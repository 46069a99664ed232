SELECT
    weather_code,
    weather_desc,
    coalesce(wordy, 'WMO ' || weather_code, 'WMO None') AS cond_desc,
    count(*) AS n_hours
FROM ${stage_weather} LEFT JOIN ${weather_code_labels} USING (weather_code)
GROUP BY ALL
