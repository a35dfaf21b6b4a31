SELECT location, date, 'fully_exceeds_vaccinated' AS rule FROM clean_vaccinations WHERE people_fully_vaccinated > people_vaccinated
UNION ALL SELECT location, date, 'vaccinated_exceeds_doses' FROM clean_vaccinations WHERE people_vaccinated > total_vaccinations
UNION ALL SELECT location, date, 'boosters_exceed_doses' FROM clean_vaccinations WHERE total_boosters > total_vaccinations
