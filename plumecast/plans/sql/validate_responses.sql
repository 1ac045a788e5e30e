SELECT 'air' AS source, response_id, verdict FROM ${air_verdicts}
UNION ALL SELECT 'weather', response_id, verdict FROM ${weather_verdicts}
UNION ALL SELECT 'location', response_id, verdict FROM ${location_verdicts}
UNION ALL SELECT 'live', response_id, verdict FROM ${live_verdicts}
