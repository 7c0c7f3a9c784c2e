WITH stated (table_name, voyage_id, column_name, found_value) AS (
    SELECT 'freight_invoices', voyage_id, 'imo_number', imo_number FROM typed_invoices
    UNION ALL SELECT 'freight_invoices', voyage_id, 'charterer', charterer FROM typed_invoices
    UNION ALL SELECT 'laytime_statements', voyage_id, 'imo_number', imo_number FROM stated_laytime
    UNION ALL SELECT 'laytime_statements', voyage_id, 'charterer', charterer FROM stated_laytime
    UNION ALL SELECT 'bunker_stems', voyage_id, 'imo_number', imo_number FROM typed_stems
)
SELECT stated.*, if(column_name = 'imo_number', imo_number, charterer) AS voyage_value,
    count(*) AS row_count
FROM stated
JOIN first_voyages USING (voyage_id)
WHERE found_value <> voyage_value
GROUP BY ALL
