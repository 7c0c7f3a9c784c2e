SELECT p.row_no, vessel_raw, vessel, p.imo_number, coalesce(voy_ref, m.voyage_id) AS voy_ref,
    p.charterer, p.load_port, disch_port,
    coalesce(grade, v.cargo_grade) AS grade,
    coalesce(qty_mt, v.cargo_qty_mt) AS qty_mt,
    coalesce(ws_rate, (
        SELECT arg_max_null(i.worldscale_points, i.row_no)
        FROM typed_invoices i WHERE i.voyage_id = v.voyage_id)) AS ws_rate,
    est_tce_usd_day, status, notes
FROM standard_positions p
LEFT JOIN match_tracker_voyages m ON m.row_no = p.row_no
LEFT JOIN first_voyages v ON v.voyage_id = coalesce(p.voy_ref, m.voyage_id)
