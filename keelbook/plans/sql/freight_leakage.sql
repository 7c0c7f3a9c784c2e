SELECT row_no, invoice_id, voyage_id, charterer,
    cargo_qty_mt * flat_rate_usd_per_mt * worldscale_points / 100 AS expected_usd,
    gross_freight_usd AS billed_usd, expected_usd - billed_usd AS shortfall_usd
FROM typed_invoices
WHERE abs(shortfall_usd) > 1
