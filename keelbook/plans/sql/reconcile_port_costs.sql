WITH booked AS (
    SELECT voyage_id, sum(fees_usd) AS fees, sum(canal_usd) AS canal FROM usd_bills GROUP BY ALL
), loaded AS (
    SELECT voyage_id[:-3] AS voyage_id, sum(port_cost_usd) AS fees, sum(canal_transit_usd) AS canal
    FROM leg_tce
    GROUP BY 1
)
SELECT voyage_id,
    coalesce(booked.fees, 0) AS source_fees_usd, coalesce(booked.canal, 0) AS source_canal_usd,
    coalesce(loaded.fees, 0) AS mart_fees_usd, coalesce(loaded.canal, 0) AS mart_canal_usd,
    loaded.voyage_id IS NOT NULL AS in_mart,
    abs(source_fees_usd - mart_fees_usd) <= 1 AND abs(source_canal_usd - mart_canal_usd) <= 1
        AS reconciled
FROM booked FULL JOIN loaded USING (voyage_id)
WHERE voyage_id IS NOT NULL
