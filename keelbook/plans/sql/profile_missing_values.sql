WITH cells AS (
    SELECT 'voyages' AS table_name, column_name, cell
    FROM voyages UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (row_no, cp_date, laycan_start, laycan_end, actual_load_date,
            actual_discharge_date, cargo_qty_mt, laden_days, ballast_days))))
    UNION ALL
    SELECT 'port_costs', column_name, cell
    FROM port_costs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE call_date)))
    UNION ALL
    SELECT 'laytime_statements', column_name, cell
    FROM laytime_statements UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (row_no, allowed_hours, used_hours, net_hours, demurrage_rate_usd_day))))
    UNION ALL
    SELECT 'open_positions', column_name, cell
    FROM open_positions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'demurrage_claims', column_name, cell
    FROM demurrage_claims UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'bunker_budget', column_name, cell
    FROM bunker_budget UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
), bare AS (
    SELECT * REPLACE (
        lower(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS cell)
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell = '') AS blank_count,
    count(*) FILTER (cell IN ('na', 'n/a', 'null', 'none')) AS token_count,
    null_count + blank_count + token_count AS missing_count
FROM bare
GROUP BY table_name, column_name
