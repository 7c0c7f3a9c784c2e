WITH staged AS (
    SELECT 'vessels' AS table_name, to_json(t) AS cells FROM typed_vessels t
    UNION ALL SELECT 'voyages', to_json(t) FROM staged_voyages t
    UNION ALL SELECT 'flat_rates', to_json(t) FROM typed_flat_rates t
    UNION ALL SELECT 'freight_invoices', to_json(t) FROM typed_invoices t
    UNION ALL SELECT 'port_costs', to_json(t) FROM typed_bills t
    UNION ALL SELECT 'bunker_stems', to_json(t) FROM typed_stems t
    UNION ALL SELECT 'laytime_statements', to_json(t) FROM typed_statements t
    UNION ALL SELECT 'broker_lines', to_json(t) FROM typed_messages t
    UNION ALL SELECT 'open_positions', to_json(t) FROM clean_open_positions t
    UNION ALL SELECT 'demurrage_claims', to_json(t) FROM typed_claims t
    UNION ALL SELECT 'bunker_budget', to_json(t) FROM typed_budget t
)
SELECT table_name, column_name, count(*) AS row_count,
    count(*) - count(cells ->> column_name) AS null_count
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM staged)
GROUP BY ALL
