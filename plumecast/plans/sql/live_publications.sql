-- Each dated observation in its last revision.
FROM ${decode_live}
WHERE pub_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, pub_time ORDER BY fetched_at DESC, response_id DESC) = 1
