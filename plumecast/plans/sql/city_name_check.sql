SELECT
    city,
    short_name,
    short_name || CASE short_name WHEN '恩施' THEN '土家族苗族自治州' WHEN '神农架' THEN '林区' ELSE '市' END AS expected_name,
    city = expected_name AS is_regular,
    count(*) OVER (PARTITION BY short_name) - 1 AS namesakes
FROM cities
