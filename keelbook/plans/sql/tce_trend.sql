SELECT 'month' AS grain, strftime(cp_date, '%Y-%m') AS period, count(*) AS voyages,
    avg(tce_usd) AS mean_tce_usd
FROM dashboard_voyages GROUP BY ALL
UNION ALL
SELECT 'year', strftime(cp_date, '%Y'), count(*), avg(tce_usd) FROM dashboard_voyages GROUP BY ALL
