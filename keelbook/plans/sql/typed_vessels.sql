SELECT row_no, build_year,
    nullif(regexp_replace(
        COLUMNS(['imo_number', 'vessel_name', 'vessel_type', 'flag_state', 'scrubber_fitted']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    CASE WHEN isfinite(dwt_mt) THEN dwt_mt END AS dwt_mt
FROM vessels
