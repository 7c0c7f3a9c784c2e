WITH ships AS (
    SELECT row_no, COLUMNS(* EXCLUDE (row_no, scrubber_fitted)) IS NULL FROM typed_vessels
), trips AS (
    SELECT row_no, COLUMNS(['voyage_id', 'imo_number', 'charterer', 'cargo_grade', 'load_port',
        'ballast_origin', 'actual_load_date', 'actual_discharge_date', 'laden_days',
        'ballast_days', 'bunker_grade']) IS NULL
    FROM (SELECT * FROM typed_voyages LEFT JOIN bunker_by_voyage USING (voyage_id))
)
SELECT 'vessels' AS table_name, row_no, column_name, 'not_null' AS violation
FROM ships UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE row_no))) WHERE is_null
UNION ALL
SELECT 'voyages', row_no, column_name, 'not_null'
FROM trips UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE row_no))) WHERE is_null
UNION ALL
SELECT 'vessels', row_no, 'imo_number', 'unique'
FROM typed_vessels QUALIFY count(imo_number) OVER (PARTITION BY imo_number) > 1
UNION ALL
SELECT 'voyages', row_no, 'voyage_id', 'unique'
FROM typed_voyages QUALIFY count(voyage_id) OVER (PARTITION BY voyage_id) > 1
