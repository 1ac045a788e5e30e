SELECT city, location_id, coalesce(match_count, 0)::INT AS match_count
FROM cities
LEFT JOIN (
    SELECT short_name, doc ->> '$.location[0].id' AS location_id, json_array_length(doc, '$.location') AS match_count
    FROM ${location_verdicts}
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY fetched_at DESC, response_id DESC) = 1
) USING (short_name)
