WITH dates (date_key) AS (
    SELECT unnest(
        [cp_date, laycan_start, laycan_end, actual_load_date, actual_discharge_date, ballast_start])
    FROM dated_voyages
    UNION SELECT unnest([invoice_date, payment_date]) FROM freight_invoices
    UNION SELECT stem_date FROM bunker_stems
    UNION SELECT call_date FROM port_costs
    UNION SELECT unnest([nor_date, commencement_date]) FROM normalize_event_dates
)
SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter,
    month(date_key)::INT AS month, day(date_key)::INT AS day
FROM dates
WHERE date_key IS NOT NULL
