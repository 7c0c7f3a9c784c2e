SELECT row_no, voyage_id,
    CASE
        WHEN voyage_id IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY voyage_id)
            THEN 'repeated_id'
        WHEN voyage_id IS NULL OR imo_number IS NULL OR charterer IS NULL OR cargo_grade IS NULL
            OR load_port IS NULL OR ballast_origin IS NULL OR actual_load_date IS NULL
            OR actual_discharge_date IS NULL OR laden_days IS NULL OR ballast_days IS NULL
            THEN 'incomplete'
        WHEN laden_days + ballast_days = 0 THEN 'zero_days'
        WHEN NOT (
            SELECT count(*) = 1 AND count(gross_freight_usd) = 1
            FROM typed_invoices i WHERE i.voyage_id = v.voyage_id) THEN 'invoice'
        WHEN NOT (
            SELECT count(*) = 1 AND count(net_hours) + count(nor_date) + count(amount_usd) = 3
            FROM typed_statements s WHERE s.voyage_id = v.voyage_id) THEN 'laytime'
        WHEN EXISTS (SELECT 1 FROM usd_bills b WHERE b.voyage_id = v.voyage_id AND rate IS NULL)
            THEN 'currency'
        ELSE 'accepted'
    END AS verdict
FROM staged_voyages v
