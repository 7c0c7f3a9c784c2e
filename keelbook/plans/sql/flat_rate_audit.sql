SELECT i.row_no, i.voyage_id, i.flat_rate_usd_per_mt AS invoice_rate, r.rate_month,
    r.flat_rate_usd_per_mt AS published_rate,
    CASE
        WHEN published_rate IS NULL THEN 'no_rate'
        WHEN abs(invoice_rate - published_rate) < 0.005 THEN 'agrees'
        WHEN invoice_rate < published_rate THEN 'below'
        ELSE 'above'
    END AS outcome
FROM typed_invoices i
JOIN first_voyages v ON v.voyage_id = i.voyage_id
LEFT JOIN typed_flat_rates r ON r.load_port = v.load_port AND r.discharge_port = v.discharge_port
    AND r.flat_rate_usd_per_mt IS NOT NULL
    AND regexp_full_match(r.rate_month, '\d{4}-(0[1-9]|1[0-2])')
    AND r.rate_month BETWEEN '0001-01' AND strftime(v.cp_date, '%Y-%m')
WHERE i.flat_rate_usd_per_mt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.row_no ORDER BY rate_month DESC, published_rate DESC) = 1
