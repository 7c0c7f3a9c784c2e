SELECT row_no, invoice_date, payment_date,
    nullif(regexp_replace(
        COLUMNS(['invoice_id', 'voyage_id', 'imo_number', 'charterer', 'currency',
            'payment_status']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(nullif(
        COLUMNS(['worldscale_points', 'flat_rate_usd_per_mt', 'cargo_qty_mt', 'overage_qty_mt',
            'gross_freight_usd']),
        'nan'), 'inf'), '-inf')
FROM freight_invoices
