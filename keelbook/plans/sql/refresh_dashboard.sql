SELECT 'tce_trend' AS report, period AS label, measure, amount
FROM tce_trend UNPIVOT (amount FOR measure IN (mean_tce_usd))
UNION ALL
SELECT 'vessel_pnl', vessel_name, measure, amount
FROM vessel_pnl UNPIVOT (
    amount FOR measure IN (gross_freight_usd, demurrage_outcome_usd, other_costs_usd))
UNION ALL
SELECT 'tce_by_cargo', cargo_grade, measure, amount
FROM tce_by_cargo UNPIVOT (amount FOR measure IN (mean_tce_usd))
UNION ALL
SELECT 'top_routes', route, measure, amount
FROM top_routes UNPIVOT (amount FOR measure IN (net_result_usd, voyages))
UNION ALL
SELECT 'demurrage_exposure', charterer, measure, amount
FROM demurrage_exposure UNPIVOT (amount FOR measure IN (total_usd, disputed_usd))
UNION ALL
SELECT 'bunker_by_scrubber', scrubber, measure, amount
FROM bunker_by_scrubber UNPIVOT (amount FOR measure IN (mean_bunker_usd, total_bunker_usd))
UNION ALL
SELECT 'market_context', cp_month, measure, amount
FROM market_context UNPIVOT (amount FOR measure IN (mean_ws_points, mean_flat_rate))
