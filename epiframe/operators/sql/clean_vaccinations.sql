SELECT * FROM clean_vaccinations
