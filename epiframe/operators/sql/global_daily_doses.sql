, d AS (SELECT date, CAST(sum(coalesce(new_vaccinations, 0)) AS BIGINT) AS new_vaccinations FROM clean_vaccinations WHERE continent IS NOT NULL GROUP BY date)
SELECT date, new_vaccinations, CAST(sum(new_vaccinations) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_doses FROM d ORDER BY date
