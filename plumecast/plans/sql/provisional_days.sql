-- The days that live observations give after the archive's cut-off.
WITH given_hours AS (
    SELECT *, pub_time::DATE AS period, round_even(co * 1000, 0) AS co_ug
    FROM ${live_publications} JOIN ${resolve_locations} USING (location_id)
    WHERE pub_time::DATE > '2026-05-27'
)
FROM ${stored_means}
