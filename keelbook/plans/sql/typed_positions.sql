SELECT row_no,
    nullif(regexp_replace(
        COLUMNS(['vessel', 'voy_ref', 'charterer', 'load_port', 'disch_port', 'grade', 'status',
            'notes']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(try_cast(regexp_extract(replace(
        COLUMNS(['qty_mt', 'ws_rate', 'est_tce_usd_day']),
        ',', ''), '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1)
        AS DOUBLE), 'inf'), '-inf')
FROM open_positions
