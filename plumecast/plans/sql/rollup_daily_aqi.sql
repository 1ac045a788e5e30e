WITH given_hours AS (SELECT *, ts::DATE AS period FROM ${compact_readings})
FROM ${stored_means}
