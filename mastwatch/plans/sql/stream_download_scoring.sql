WITH points AS (SELECT technology, signal_strength_dbm AS x, ln(1 + download_mb) AS y FROM ($history)),
fits AS (
    SELECT technology, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM points
    GROUP BY technology
    HAVING count(*) >= 100 AND count(DISTINCT x) >= 2
), lines AS (
    SELECT technology, a, b, sqrt(avg((y - a - b * x) ** 2)) AS s FROM points JOIN fits USING (technology) GROUP BY ALL
)
SELECT delivery_id, tower_id, download_mb, exp(a + b * signal_strength_dbm) - 1 AS typical_download_mb,
       ln(1 + download_mb) < a + b * signal_strength_dbm - 3 * s AS is_underperforming
FROM ($live) LEFT JOIN lines USING (technology)
