WITH keyed AS (
    SELECT v.*, row_number() OVER (ORDER BY row_no) AS n, charterer_id, cargo_id,
        b.port_id AS ballast_id, l.port_id AS load_id, d.port_id AS discharge_id
    FROM accepted_voyages v
    JOIN dim_charterer ON charterer_name = charterer
    JOIN dim_cargo USING (cargo_grade)
    JOIN dim_port b ON b.port_name = ballast_origin AND NOT b.is_virtual_port
        AND b.country IS NULL AND b.region IS NULL
    JOIN dim_port l ON l.port_name = load_port AND NOT l.is_virtual_port
        AND l.country IS NOT DISTINCT FROM load_country
        AND l.region IS NOT DISTINCT FROM load_region
    JOIN dim_port d ON d.port_name = discharge_port
        AND d.is_virtual_port = (upper(discharge_port) = 'STS')
        AND d.country = discharge_country AND d.region = discharge_region
)
SELECT 2 * n - 1 AS leg_id, voyage_id || '-L' AS voyage_id, 'Laden' AS leg_type, charterer_id,
    cargo_id, load_id AS origin_port_id, discharge_id AS destination_port_id,
    actual_load_date AS start_date, actual_discharge_date AS end_date, laden_days AS leg_days
FROM keyed
UNION ALL
SELECT 2 * n, voyage_id || '-B', 'Ballast', charterer_id, cargo_id, ballast_id, load_id,
    ballast_start, actual_load_date, ballast_days
FROM keyed
