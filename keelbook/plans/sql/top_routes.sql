WITH routes AS (
    SELECT load_port || ' to ' || discharge_port AS route, sum(net_result_usd) AS net_result_usd,
        count(*) AS voyages
    FROM dashboard_voyages
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY net_result_usd DESC, route)::INT AS place, *
FROM routes
QUALIFY place <= 10
