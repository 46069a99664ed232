SELECT *, ceil(position / 100)::INTEGER AS batch_no
FROM ${plan_weather_requests}
WHERE fecha NOT IN (SELECT fecha FROM fetch_ledger)
