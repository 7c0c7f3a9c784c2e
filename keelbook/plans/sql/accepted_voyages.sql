SELECT v.* REPLACE (coalesce(sts_transfer = 'Y', false) AS sts_transfer),
    coalesce(s.disputed = 'Y', false) AS disputed, s.nor_date,
    i.gross_freight_usd,
    coalesce(i.worldscale_points, 0) AS ws_points,
    coalesce(i.flat_rate_usd_per_mt, 0) AS flat_rate_usd_per_mt,
    coalesce(b.bunker_cost_usd, 0) AS bunker_cost_usd, b.bunker_grade,
    coalesce(l.fees_usd, 0) AS load_fees_usd, coalesce(l.canal_usd, 0) AS load_canal_usd,
    coalesce(d.fees_usd, 0) AS discharge_fees_usd, coalesce(d.canal_usd, 0) AS discharge_canal_usd,
    if(s.net_hours < 0, 1, -1) * abs(s.amount_usd) AS demurrage_cost_usd
FROM dated_voyages v
JOIN typed_invoices i ON i.voyage_id = v.voyage_id
JOIN typed_statements s ON s.voyage_id = v.voyage_id
LEFT JOIN bunker_by_voyage b ON b.voyage_id = v.voyage_id
LEFT JOIN port_costs_by_side l ON l.voyage_id = v.voyage_id AND l.side = 'load'
LEFT JOIN port_costs_by_side d ON d.voyage_id = v.voyage_id AND d.side = 'discharge'
WHERE v.row_no IN (SELECT row_no FROM screen_voyages WHERE verdict = 'accepted')
