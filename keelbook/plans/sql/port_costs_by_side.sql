SELECT voyage_id, side, count(*) AS bills, count(*) - count(rate) AS unconverted_bills,
    coalesce(sum(fees_usd), 0) AS fees_usd, coalesce(sum(canal_usd), 0) AS canal_usd
FROM usd_bills
WHERE voyage_id IS NOT NULL AND side IS NOT NULL
GROUP BY ALL
