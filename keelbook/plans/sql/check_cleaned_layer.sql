WITH checks (check_name, checked, violations, allowed) AS (
    SELECT 'blank_discharge', count(*),
        count(*) - count(discharge_port || discharge_country || discharge_region), 0::BIGINT
    FROM staged_voyages
    UNION ALL SELECT 'blank_call_port', count(*), count(*) - count(port), 0 FROM typed_bills
    UNION ALL
    SELECT 'blank_laytime_amount', count(*), count(*) - count(amount_usd), 0 FROM clean_laytime
    UNION ALL
    SELECT 'unreferenced_positions', count(*), count(*) - count(voy_ref), 42
    FROM clean_open_positions
)
SELECT *, violations <= allowed AS passed FROM checks
