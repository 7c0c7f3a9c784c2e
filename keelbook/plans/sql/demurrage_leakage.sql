WITH overruns AS (
    SELECT charterer, (used_hours - allowed_hours) / 24 * demurrage_rate_usd_day AS earned,
        abs(amount_usd) AS settled
    FROM typed_statements
    WHERE charterer IS NOT NULL AND used_hours > allowed_hours AND earned - settled IS NOT NULL
)
SELECT charterer, count(*) AS statements, sum(earned) AS earned_usd, sum(settled) AS settled_usd,
    count(*) FILTER (earned - settled > 1) AS short_statements,
    coalesce(sum(earned - settled) FILTER (earned - settled > 1), 0) AS shortfall_usd
FROM overruns
GROUP BY ALL
