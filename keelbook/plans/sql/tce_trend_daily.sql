SELECT cp_date, count(*) AS voyages, avg(tce_usd) AS mean_tce_usd
FROM dashboard_voyages
WHERE cp_date BETWEEN DATE '2024-09-22' AND DATE '2024-12-31'
GROUP BY ALL
