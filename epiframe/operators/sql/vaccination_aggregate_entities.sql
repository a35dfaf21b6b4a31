SELECT DISTINCT location FROM vaccination_reports WHERE continent IS NULL ORDER BY location
