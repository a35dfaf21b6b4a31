, s AS (SELECT location, date, new_cases,
        avg(CAST(new_cases AS DOUBLE)) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_7_avg FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c)
SELECT * FROM s WHERE new_cases >= 100 AND prior_7_avg IS NOT NULL AND new_cases > 10 * prior_7_avg
