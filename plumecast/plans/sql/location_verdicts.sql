WITH given_responses AS (FROM location_responses)
SELECT *, coalesce(failure, CASE
    WHEN (doc -> 'code')::VARCHAR IS DISTINCT FROM '"200"' THEN 'code'
    WHEN (doc ->> '$.location[0].id') <> '' THEN 'ok'
    ELSE 'content' END) AS verdict
FROM ${response_documents}
