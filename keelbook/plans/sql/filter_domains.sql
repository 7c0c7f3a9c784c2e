WITH choices (filter_name, choice) AS (
    SELECT 'vessel', vessel_name FROM dim_vessel
    UNION SELECT 'cargo', cargo_grade FROM dim_cargo
    UNION SELECT 'charterer', charterer_name FROM dim_charterer
    UNION SELECT 'port', port_name FROM dim_port
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY choice)::INT AS sort_no
FROM choices
WHERE choice IS NOT NULL
