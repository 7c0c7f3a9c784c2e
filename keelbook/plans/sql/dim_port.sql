WITH ports (port_name, country, region, is_virtual_port) AS (
    SELECT load_port, load_country, load_region, false FROM staged_voyages
    UNION
    SELECT discharge_port, discharge_country, discharge_region, upper(discharge_port) = 'STS'
    FROM staged_voyages
    UNION SELECT ballast_origin, NULL, NULL, false FROM staged_voyages
    UNION SELECT bunker_port, NULL, NULL, false FROM typed_stems
    UNION SELECT port, NULL, NULL, false FROM typed_bills
    UNION SELECT load_port, NULL, NULL, false FROM standard_positions
    UNION SELECT disch_port, NULL, NULL, false FROM standard_positions
)
SELECT row_number() OVER (
    ORDER BY is_virtual_port, port_name, country NULLS FIRST, region NULLS FIRST)::INT AS port_id, *
FROM ports
WHERE port_name IS NOT NULL
