SELECT row_no,
    nullif(regexp_replace(
        COLUMNS(['voy_ref', 'vessel', 'counterparty', 'claim_type', 'status']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(try_cast(regexp_extract(replace(
        COLUMNS(['claimed_usd', 'agreed_usd', 'days_outstanding']),
        ',', ''), '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1)
        AS DOUBLE), 'inf'), '-inf')
FROM demurrage_claims
