SELECT city, location_id, pub_time, aqi, category, primary_pollutant, pm25, pm10, o3, so2, no2, co
FROM ${resolve_locations} JOIN ${decode_live} USING (location_id)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY pub_time DESC NULLS LAST, fetched_at DESC, response_id DESC) = 1
