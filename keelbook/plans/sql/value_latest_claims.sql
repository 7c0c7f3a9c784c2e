SELECT voy_ref, row_no, counterparty, claimed_usd, agreed_usd,
    CASE
        WHEN agreed_usd IS NOT NULL THEN agreed_usd
        WHEN lower(status) = 'agreed' THEN claimed_usd
        ELSE claimed_usd * 0.72
    END AS value_usd,
    CASE
        WHEN agreed_usd IS NOT NULL THEN 'agreed_amount'
        WHEN claimed_usd IS NOT NULL AND lower(status) = 'agreed' THEN 'agreed_status'
        WHEN claimed_usd IS NOT NULL THEN 'expected_recovery'
        ELSE 'no_amount'
    END AS basis
FROM typed_claims
WHERE voy_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY voy_ref ORDER BY row_no DESC) = 1
