SELECT location, date, new_cases, new_deaths FROM clean_cases WHERE new_cases < 0 OR new_deaths < 0
