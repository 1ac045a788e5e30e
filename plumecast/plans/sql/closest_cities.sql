SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(r, 9) DESC, ordinal)::INT AS rank, partner,
    common_days, r
FROM (SELECT *, unnest([city_a, city_b]) AS city, unnest([city_b, city_a]) AS partner FROM ${city_synchrony})
JOIN (SELECT city AS partner, ordinal FROM cities) USING (partner)
WHERE r IS NOT NULL
QUALIFY rank <= 3
