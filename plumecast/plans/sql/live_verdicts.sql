WITH given_responses AS (FROM live_responses)
SELECT *, coalesce(failure, CASE
    WHEN (doc -> 'code')::VARCHAR IS DISTINCT FROM '"200"' THEN 'code'
    WHEN len(json_keys(doc, '$.now')) > 0 THEN 'ok'
    ELSE 'content' END) AS verdict
FROM ${response_documents}
