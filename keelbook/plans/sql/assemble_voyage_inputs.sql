SELECT voyage_id, laden_days, ballast_days, sts_transfer, disputed, gross_freight_usd, ws_points,
    flat_rate_usd_per_mt, bunker_cost_usd, load_fees_usd, load_canal_usd, discharge_fees_usd,
    discharge_canal_usd, demurrage_cost_usd, est_tce_usd_day AS est_tce
FROM accepted_voyages
LEFT JOIN latest_estimated_tce ON voy_ref = voyage_id
