SELECT strftime(cp_date, '%Y-%m') AS cp_month, count(*) AS voyages,
    avg(ws_points) AS mean_ws_points, avg(flat_rate_usd_per_mt) AS mean_flat_rate
FROM dashboard_voyages
GROUP BY ALL
