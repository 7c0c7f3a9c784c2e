SELECT 'voyages' AS dataset, count(*) AS rows_written,
    count(*) FILTER (
        (c.discharge_port, c.discharge_country, c.discharge_region)
        IS DISTINCT FROM (raw.discharge_port, raw.discharge_country, raw.discharge_region)
    ) AS rows_repaired,
    0::BIGINT AS rows_unresolved
FROM clean_voyages c JOIN voyages raw USING (row_no)
UNION ALL
SELECT 'port_costs', count(*),
    count(*) FILTER (port = 'STS') - (SELECT count(*) FROM port_costs WHERE port = 'STS'), 0
FROM clean_port_costs
UNION ALL
SELECT 'laytime_statements', count(*), count(*) FILTER (amount_source = 'claim'),
    count(*) FILTER (amount_source = 'unresolved')
FROM clean_laytime
UNION ALL
SELECT 'open_positions', count(*), (SELECT count(voyage_id) FROM match_tracker_voyages),
    count(*) FILTER (voy_ref IS NULL)
FROM clean_open_positions
UNION ALL SELECT 'vessels', count(*), 0, 0 FROM vessels
UNION ALL SELECT 'freight_invoices', count(*), 0, 0 FROM freight_invoices
UNION ALL SELECT 'bunker_stems', count(*), 0, 0 FROM bunker_stems
UNION ALL SELECT 'flat_rates', count(*), 0, 0 FROM flat_rates
UNION ALL SELECT 'broker_lines', count(*), 0, 0 FROM broker_lines
