-- Each of given_responses once, with its body as a document if that is one JSON object.
SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http' WHEN doc IS NULL THEN 'json' END AS failure
FROM (
    SELECT *, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc
    FROM (SELECT DISTINCT * FROM given_responses)
)
