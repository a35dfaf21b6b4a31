, s AS (SELECT location, date, total_cases, lag(total_cases) OVER (PARTITION BY location ORDER BY date) AS previous_total_cases
    FROM clean_cases WHERE continent IS NOT NULL AND total_cases IS NOT NULL)
SELECT location, date, total_cases, previous_total_cases, previous_total_cases - total_cases AS "drop" FROM s WHERE total_cases < previous_total_cases ORDER BY location, date
