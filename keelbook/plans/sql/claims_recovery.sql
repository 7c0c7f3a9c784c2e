WITH claims AS (
    SELECT c.*, days_outstanding, basis LIKE 'agreed%' AS settled
    FROM value_latest_claims c
    JOIN typed_claims USING (row_no)
)
SELECT counterparty, count(*) FILTER (settled) AS settled_claims,
    count(*) FILTER (NOT settled) AS open_claims,
    sum(value_usd) FILTER (settled) / sum(claimed_usd) FILTER (settled) AS recovery_rate,
    coalesce(sum(claimed_usd) FILTER (NOT settled), 0) AS open_claimed_usd,
    max(days_outstanding) FILTER (NOT settled) AS oldest_open_days
FROM claims
WHERE counterparty IS NOT NULL AND claimed_usd > 0
GROUP BY ALL
