SELECT row_no,
    nullif(regexp_replace(
        COLUMNS(['voyage_id', 'vessel', 'grade']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(try_cast(regexp_extract(replace(
        COLUMNS(['budget_mt', 'budget_usd_per_mt', 'actual_mt', 'actual_usd_per_mt',
            'variance_usd']),
        ',', ''), '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1)
        AS DOUBLE), 'inf'), '-inf')
FROM bunker_budget
