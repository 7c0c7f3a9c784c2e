WITH moves (origin, destination) AS (
    SELECT ballast_origin, load_port FROM first_voyages
    UNION ALL SELECT load_port, discharge_port FROM first_voyages
)
SELECT * FROM moves
WHERE origin <> destination
    AND lower(origin) NOT IN ('sts', 'na', 'n/a', 'null', 'none')
    AND lower(destination) NOT IN ('sts', 'na', 'n/a', 'null', 'none')
