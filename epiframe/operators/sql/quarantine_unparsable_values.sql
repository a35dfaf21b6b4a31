, cells AS (
    SELECT 'population' AS column_name, population AS raw_value, location FROM case_reports WHERE population IS NOT NULL AND NOT coalesce((regexp_full_match(trim(population), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(population) AS DOUBLE))), false)
    UNION ALL SELECT 'total_cases' AS column_name, total_cases AS raw_value, location FROM case_reports WHERE total_cases IS NOT NULL AND NOT coalesce((regexp_full_match(trim(total_cases), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_cases) AS DOUBLE))), false)
    UNION ALL SELECT 'total_deaths' AS column_name, total_deaths AS raw_value, location FROM case_reports WHERE total_deaths IS NOT NULL AND NOT coalesce((regexp_full_match(trim(total_deaths), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_deaths) AS DOUBLE))), false)
    UNION ALL SELECT 'new_cases' AS column_name, new_cases AS raw_value, location FROM case_reports WHERE new_cases IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_cases), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases) AS DOUBLE))), false)
    UNION ALL SELECT 'new_deaths' AS column_name, new_deaths AS raw_value, location FROM case_reports WHERE new_deaths IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_deaths), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths) AS DOUBLE))), false)
    UNION ALL SELECT 'new_cases_smoothed' AS column_name, new_cases_smoothed AS raw_value, location FROM case_reports WHERE new_cases_smoothed IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_cases_smoothed), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases_smoothed) AS DOUBLE))), false)
    UNION ALL SELECT 'new_deaths_smoothed' AS column_name, new_deaths_smoothed AS raw_value, location FROM case_reports WHERE new_deaths_smoothed IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_deaths_smoothed), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths_smoothed) AS DOUBLE))), false)
    UNION ALL SELECT 'total_cases_per_million' AS column_name, total_cases_per_million AS raw_value, location FROM case_reports WHERE total_cases_per_million IS NOT NULL AND NOT coalesce((regexp_full_match(trim(total_cases_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_cases_per_million) AS DOUBLE))), false)
    UNION ALL SELECT 'new_cases_per_million' AS column_name, new_cases_per_million AS raw_value, location FROM case_reports WHERE new_cases_per_million IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_cases_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases_per_million) AS DOUBLE))), false)
    UNION ALL SELECT 'total_deaths_per_million' AS column_name, total_deaths_per_million AS raw_value, location FROM case_reports WHERE total_deaths_per_million IS NOT NULL AND NOT coalesce((regexp_full_match(trim(total_deaths_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(total_deaths_per_million) AS DOUBLE))), false)
    UNION ALL SELECT 'new_deaths_per_million' AS column_name, new_deaths_per_million AS raw_value, location FROM case_reports WHERE new_deaths_per_million IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_deaths_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths_per_million) AS DOUBLE))), false)
    UNION ALL SELECT 'new_cases_smoothed_per_million' AS column_name, new_cases_smoothed_per_million AS raw_value, location FROM case_reports WHERE new_cases_smoothed_per_million IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_cases_smoothed_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_cases_smoothed_per_million) AS DOUBLE))), false)
    UNION ALL SELECT 'new_deaths_smoothed_per_million' AS column_name, new_deaths_smoothed_per_million AS raw_value, location FROM case_reports WHERE new_deaths_smoothed_per_million IS NOT NULL AND NOT coalesce((regexp_full_match(trim(new_deaths_smoothed_per_million), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(new_deaths_smoothed_per_million) AS DOUBLE))), false)
    UNION ALL SELECT 'reproduction_rate' AS column_name, reproduction_rate AS raw_value, location FROM case_reports WHERE reproduction_rate IS NOT NULL AND NOT coalesce((regexp_full_match(trim(reproduction_rate), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(reproduction_rate) AS DOUBLE))), false)
)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT location) AS BIGINT) AS locations
FROM cells GROUP BY column_name, raw_value ORDER BY column_name, occurrences DESC, raw_value
