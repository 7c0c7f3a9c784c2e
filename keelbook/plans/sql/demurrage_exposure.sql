SELECT charterer, count(*) AS voyages, -sum(demurrage_cost_usd) AS total_usd,
    count(*) FILTER (disputed) AS disputed_voyages,
    -sum(demurrage_cost_usd) FILTER (disputed) AS disputed_usd
FROM dashboard_voyages
GROUP BY ALL
