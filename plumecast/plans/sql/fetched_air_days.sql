-- The daily table of all accepted air responses.
WITH given_hours AS (SELECT *, ts::DATE AS period FROM ${decode_hourly})
FROM ${stored_means}
