SELECT call_date,
    nullif(regexp_replace(
        COLUMNS(['port_call_id', 'voyage_id', 'port', 'port_type', 'currency']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(try_cast(regexp_extract(replace(
        COLUMNS(['agency_fee', 'pilotage', 'towage', 'port_dues', 'mooring', 'canal_transit']),
        ',', ''), '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1)
        AS DOUBLE), 'inf'), '-inf')
FROM clean_port_costs
