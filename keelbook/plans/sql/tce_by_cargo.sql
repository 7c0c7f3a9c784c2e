SELECT cargo_grade, count(*) AS voyages, avg(tce_usd) AS mean_tce_usd
FROM dashboard_voyages
GROUP BY ALL
