WITH scenarios (currency, shift_pct) AS (
    VALUES ('EUR', -10), ('EUR', 10), ('AED', -10), ('AED', 10), ('SGD', -10), ('SGD', 10)
), recomputed AS (
    SELECT s.currency, shift_pct, total_days,
        sum(fees_usd + canal_usd) FILTER (b.currency = s.currency) AS exposure,
        gross_freight_usd - bunker_cost_usd - demurrage_cost_usd - coalesce(
            sum((fees_usd + canal_usd) * if(b.currency = s.currency, 1 + shift_pct / 100, 1)), 0)
            AS net
    FROM scenarios s
    LEFT JOIN voyage_pnl p ON true
    LEFT JOIN usd_bills b ON b.voyage_id = p.voyage_id AND side IN ('load', 'discharge')
    GROUP BY s.currency, shift_pct, p.voyage_id, total_days, gross_freight_usd, bunker_cost_usd,
        demurrage_cost_usd
)
SELECT currency, shift_pct, coalesce(sum(exposure), 0) AS exposure_usd,
    coalesce(sum(net), 0) AS net_result_usd, avg(net / total_days) AS mean_tce_usd,
    count(*) FILTER (net < 0) AS loss_voyages
FROM recomputed
GROUP BY ALL
