, k AS (SELECT coalesce(c.location, v.location) AS location, c.location IS NOT NULL AS inc, v.location IS NOT NULL AS inv
    FROM (SELECT location, date FROM clean_cases) c FULL OUTER JOIN (SELECT location, date FROM clean_vaccinations) v ON c.location = v.location AND c.date = v.date)
SELECT location, CAST(count(*) FILTER (WHERE inc AND NOT inv) AS BIGINT) AS cases_only_days, CAST(count(*) FILTER (WHERE inv AND NOT inc) AS BIGINT) AS vax_only_days,
    CAST(count(*) FILTER (WHERE inc AND inv) AS BIGINT) AS both_days FROM k GROUP BY location ORDER BY location
