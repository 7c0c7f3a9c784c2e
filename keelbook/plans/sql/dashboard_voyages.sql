SELECT p.voyage_id, p.cp_date, s.vessel_name, charterer, cargo_grade, load_port, discharge_port,
    scrubber_fitted, disputed, ws_points, flat_rate_usd_per_mt, p.gross_freight_usd,
    p.bunker_cost_usd, p.demurrage_cost_usd, total_cost_usd, net_result_usd, total_days, tce_usd
FROM voyage_pnl p
JOIN accepted_voyages v ON v.voyage_id = p.voyage_id
JOIN dim_vessel s ON s.imo_number = p.imo_number
WHERE s.vessel_name IS NOT NULL
    AND p.cp_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
    AND tce_usd BETWEEN -100000 AND 300000
