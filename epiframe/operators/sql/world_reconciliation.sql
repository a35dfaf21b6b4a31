, per AS (SELECT location, max(population) AS population, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths FROM clean_cases WHERE continent IS NOT NULL GROUP BY location),
s AS (SELECT CAST(sum(total_cases) AS BIGINT) AS sc, CAST(sum(total_deaths) AS BIGINT) AS sd FROM per),
w AS (SELECT max(total_cases) AS wc, max(total_deaths) AS wd FROM clean_cases WHERE location = 'World')
SELECT sc AS sum_country_cases, wc AS world_cases, sc - wc AS cases_diff, sd AS sum_country_deaths, wd AS world_deaths, sd - wd AS deaths_diff FROM s, w
