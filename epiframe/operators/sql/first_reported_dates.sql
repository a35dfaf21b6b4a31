SELECT location, min(CASE WHEN total_cases > 0 THEN date END) AS first_case_date, min(CASE WHEN total_deaths > 0 THEN date END) AS first_death_date
FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c GROUP BY location ORDER BY location
