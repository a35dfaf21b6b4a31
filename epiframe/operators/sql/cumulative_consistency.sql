, agg AS (SELECT location, max(total_cases) AS mc, CAST(sum(new_cases) AS BIGINT) AS sc, max(total_deaths) AS md, CAST(sum(new_deaths) AS BIGINT) AS sd FROM (SELECT * FROM clean_cases WHERE continent IS NOT NULL) c GROUP BY location)
SELECT location, mc AS max_total_cases, sc AS sum_new_cases, mc - sc AS cases_gap, md AS max_total_deaths, sd AS sum_new_deaths, md - sd AS deaths_gap FROM agg ORDER BY location
