, cells AS (
    SELECT 'new_vaccinations' AS column_name, new_vaccinations AS raw_value, location FROM vaccination_reports WHERE new_vaccinations IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_vaccinations), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_vaccinations) AS DOUBLE))), false)
    UNION ALL SELECT 'total_vaccinations' AS column_name, total_vaccinations AS raw_value, location FROM vaccination_reports WHERE total_vaccinations IS NOT NULL AND NOT coalesce((regexp_full_match(trim(total_vaccinations), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_vaccinations) AS DOUBLE))), false)
    UNION ALL SELECT 'people_vaccinated' AS column_name, people_vaccinated AS raw_value, location FROM vaccination_reports WHERE people_vaccinated IS NOT NULL AND NOT coalesce((regexp_full_match(trim(people_vaccinated), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(people_vaccinated) AS DOUBLE))), false)
    UNION ALL SELECT 'people_fully_vaccinated' AS column_name, people_fully_vaccinated AS raw_value, location FROM vaccination_reports WHERE people_fully_vaccinated IS NOT NULL AND NOT coalesce((regexp_full_match(trim(people_fully_vaccinated), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(people_fully_vaccinated) AS DOUBLE))), false)
    UNION ALL SELECT 'total_boosters' AS column_name, total_boosters AS raw_value, location FROM vaccination_reports WHERE total_boosters IS NOT NULL AND NOT coalesce((regexp_full_match(trim(total_boosters), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_boosters) AS DOUBLE))), false)
    UNION ALL SELECT 'positive_rate' AS column_name, positive_rate AS raw_value, location FROM vaccination_reports WHERE positive_rate IS NOT NULL AND NOT coalesce((regexp_full_match(trim(positive_rate), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(positive_rate) AS DOUBLE))), false)
)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT location) AS BIGINT) AS locations
FROM cells GROUP BY column_name, raw_value ORDER BY column_name, occurrences DESC, raw_value
