, s AS (SELECT location, date, reproduction_rate, greatest(coalesce(new_cases, 0), 0) AS n,
    row_number() OVER (PARTITION BY location ORDER BY date) AS i FROM clean_cases WHERE continent IS NOT NULL),
w AS (SELECT unnest([5, 15, 20, 20, 15, 10, 7, 4, 3, 1]) AS percent, unnest(range(1, 11)) AS k),
p AS (SELECT s.location, s.i, sum(w.percent * e.n) AS pressure FROM s JOIN w ON true
    JOIN s e ON e.location IS NOT DISTINCT FROM s.location AND e.i = s.i - w.k GROUP BY s.location, s.i),
t AS (SELECT s.*, sum(n) OVER r AS cases, sum(pressure) OVER r AS pressures FROM s
    LEFT JOIN p ON p.location IS NOT DISTINCT FROM s.location AND p.i = s.i
    WINDOW r AS (PARTITION BY s.location ORDER BY s.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT location, date, CASE WHEN pressures <> 0 THEN 100 * CAST(cases AS DOUBLE) / CAST(pressures AS DOUBLE) END AS estimated_r,
    reproduction_rate AS published_r FROM t WHERE i > 16
