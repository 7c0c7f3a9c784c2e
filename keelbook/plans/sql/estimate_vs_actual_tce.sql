SELECT strftime(cp_date, '%Y-%m') AS cp_month, count(*) AS voyages,
    count(est_tce_usd_day) AS estimated_voyages, avg(est_tce_usd_day - tce_usd) AS mean_error_usd,
    avg(abs(est_tce_usd_day - tce_usd)) AS mean_abs_error_usd
FROM dashboard_voyages
LEFT JOIN latest_estimated_tce ON voy_ref = voyage_id
GROUP BY ALL
