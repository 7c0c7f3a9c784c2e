SELECT leg_id, k.voyage_id, imo_number, charterer_id, cargo_id, origin_port_id, destination_port_id,
    start_date, end_date, leg_type, sts_transfer, disputed, k.leg_days, bunker_grade, ws_points,
    flat_rate_usd_per_mt, t.* EXCLUDE (voyage_id, leg_days), est_tce_usd_day AS est_tce
FROM split_legs k
JOIN leg_tce t ON t.voyage_id = k.voyage_id
JOIN accepted_voyages v ON v.voyage_id = k.voyage_id[:-3]
LEFT JOIN latest_estimated_tce e ON e.voy_ref = v.voyage_id
