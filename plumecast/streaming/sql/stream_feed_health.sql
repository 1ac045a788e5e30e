SELECT
    date_trunc('hour', v.fetched_at) AS hour_start, count(*) AS responses, count(DISTINCT v.location_id) AS locations,
    count(*) FILTER (verdict = 'ok') AS accepted,
    count(*) FILTER (verdict = 'http') AS http_failures,
    responses - accepted - http_failures AS bad_bodies,
    count(*) FILTER (pub_time < v.fetched_at - INTERVAL 2 HOUR) AS stale
FROM ${live_verdicts} AS v LEFT JOIN ${decode_live} USING (response_id)
GROUP BY hour_start
