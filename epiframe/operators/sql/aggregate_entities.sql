SELECT DISTINCT location FROM case_reports WHERE continent IS NULL ORDER BY location
