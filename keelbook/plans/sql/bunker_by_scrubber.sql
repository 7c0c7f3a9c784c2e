SELECT if(scrubber_fitted, 'Yes', 'No') AS scrubber, count(*) AS voyages,
    avg(bunker_cost_usd) AS mean_bunker_usd, sum(bunker_cost_usd) AS total_bunker_usd
FROM dashboard_voyages
GROUP BY ALL
