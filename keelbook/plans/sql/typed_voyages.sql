SELECT row_no, cp_date, laycan_start, laycan_end, actual_load_date, actual_discharge_date,
    nullif(regexp_replace(
        COLUMNS(['voyage_id', 'imo_number', 'vessel_name', 'vessel_type', 'load_port',
            'load_country', 'load_region', 'discharge_port', 'discharge_country',
            'discharge_region', 'cargo_grade', 'charterer', 'sts_transfer', 'ballast_origin']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(nullif(
        COLUMNS(['cargo_qty_mt', 'laden_days', 'ballast_days']),
        'nan'), 'inf'), '-inf')
FROM voyages
