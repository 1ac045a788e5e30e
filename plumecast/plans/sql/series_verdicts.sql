-- The verdicts of given_series: documents with their parsed times and their lists of JSON values.
SELECT *, coalesce(failure, CASE
    WHEN len(times) > 0
        AND list_count(times) = len(times)
        AND list_bool_and([coalesce(len(numbers), 0) = len(times) FOR numbers IN lists])
        AND list_bool_and([
            coalesce(json_type(n), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') FOR n IN flatten(lists)
        ])
    THEN 'ok' ELSE 'content' END) AS verdict
FROM given_series
