, s AS (SELECT location, date, total_cases_per_million AS published, 1000000.0 * total_cases / population AS recomputed
    FROM clean_cases WHERE total_cases IS NOT NULL AND total_cases_per_million IS NOT NULL AND population > 0)
SELECT * FROM s WHERE abs(published - recomputed) > 0.001 * greatest(1.0, abs(recomputed))
