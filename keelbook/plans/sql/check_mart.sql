WITH checks (check_name, observed, passed) AS (
    SELECT 'vessel_rows', count(*), count(*) > 0 FROM dim_vessel
    UNION ALL SELECT 'charterer_rows', count(*), count(*) > 0 FROM dim_charterer
    UNION ALL SELECT 'cargo_rows', count(*), count(*) > 0 FROM dim_cargo
    UNION ALL SELECT 'port_rows', count(*), count(*) > 0 FROM dim_port
    UNION ALL SELECT 'date_rows', count(*), count(*) > 0 FROM dim_date
    UNION ALL
    SELECT 'leg_rows', count(*), count(*) = 2 * (SELECT count(*) FROM accepted_voyages)
    FROM split_legs
    UNION ALL
    SELECT 'bad_suffixes', count(*), count(*) = 0
    FROM split_legs WHERE voyage_id[-2:] NOT IN ('-L', '-B')
    UNION ALL
    SELECT 'freight_mismatches', count(*), count(*) = 0
    FROM reconcile_freight WHERE in_mart AND NOT reconciled
    UNION ALL
    SELECT 'bunker_mismatches', count(*), count(*) = 0
    FROM reconcile_bunkers WHERE in_mart AND NOT reconciled
    UNION ALL
    SELECT 'port_cost_mismatches', count(*), count(*) = 0
    FROM reconcile_port_costs WHERE in_mart AND NOT reconciled
)
SELECT *, check_name <> 'port_cost_mismatches' AS blocking FROM checks
