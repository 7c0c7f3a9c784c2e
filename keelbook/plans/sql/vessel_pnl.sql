SELECT vessel_name, count(*) AS voyages, sum(gross_freight_usd) AS gross_freight_usd,
    -sum(demurrage_cost_usd) AS demurrage_outcome_usd,
    -sum(total_cost_usd - demurrage_cost_usd) AS other_costs_usd
FROM dashboard_voyages
GROUP BY ALL
