WITH booked AS (
    SELECT voyage_id, sum(total_cost_usd) AS usd FROM typed_stems GROUP BY ALL
), loaded AS (
    SELECT voyage_id[:-3] AS voyage_id, sum(bunker_cost_usd) AS usd FROM leg_tce GROUP BY 1
)
SELECT voyage_id, coalesce(booked.usd, 0) AS source_usd, coalesce(loaded.usd, 0) AS mart_usd,
    loaded.voyage_id IS NOT NULL AS in_mart, abs(source_usd - mart_usd) <= 1 AS reconciled
FROM booked FULL JOIN loaded USING (voyage_id)
WHERE voyage_id IS NOT NULL
