SELECT port_call_id, voyage_id, port, currency, fees_usd,
    median(fees_usd) OVER (PARTITION BY port) AS median_usd, fees_usd / median_usd AS ratio
FROM usd_bills
WHERE fees_usd > 0
QUALIFY ratio > 3 OR ratio < 1 / 3
