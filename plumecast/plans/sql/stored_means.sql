-- The means of given_hours, whose periods are dates, at the precision at which they are stored.
SELECT city, period AS obs_date, round_even(pm25 * 10, 0) / 10 AS pm25, round_even(pm10 * 10, 0) / 10 AS pm10,
    round_even(o3 * 10, 0) / 10 AS o3, round_even(so2 * 10, 0) / 10 AS so2, round_even(no2 * 10, 0) / 10 AS no2,
    round_even(co * 100, 0) / 100 AS co, aqi, readings
FROM ${period_means}
