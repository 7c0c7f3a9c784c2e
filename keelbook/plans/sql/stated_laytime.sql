SELECT row_no,
    nullif(regexp_replace(
        COLUMNS(['laytime_id', 'voyage_id', 'imo_number', 'charterer', 'nor_tendered',
            'commencement', 'statement_type', 'disputed', 'counterparty']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(nullif(
        COLUMNS(['allowed_hours', 'used_hours', 'net_hours', 'demurrage_rate_usd_day']),
        'nan'), 'inf'), '-inf'),
    nullif(nullif(try_cast(regexp_extract(replace(
        COLUMNS(['amount_usd']),
        ',', ''), '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1)
        AS DOUBLE), 'inf'), '-inf')
FROM laytime_statements
