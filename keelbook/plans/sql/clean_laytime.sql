SELECT raw.* REPLACE (coalesce(s.amount_usd, round(c.value_usd, 2)) AS amount_usd),
    CASE
        WHEN s.amount_usd IS NOT NULL THEN 'statement'
        WHEN c.value_usd IS NOT NULL THEN 'claim'
        ELSE 'unresolved'
    END AS amount_source
FROM laytime_statements raw
JOIN stated_laytime s ON s.row_no = raw.row_no
LEFT JOIN value_latest_claims c ON c.voy_ref = s.voyage_id
