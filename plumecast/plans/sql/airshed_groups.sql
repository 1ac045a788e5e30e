WITH RECURSIVE linked AS (
    SELECT unnest([city_a, city_b]) AS city, unnest([city_b, city_a]) AS partner FROM ${city_synchrony} WHERE r >= 0.75
), reached AS (
    SELECT city, city AS member FROM cities
    UNION SELECT reached.city, partner FROM reached JOIN linked ON linked.city = member
)
SELECT r.city, arg_min(member, ordinal) AS group_city, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.city = r.city) AS links
FROM reached AS r JOIN cities ON cities.city = member
GROUP BY r.city
