WITH problems (problem, ref) AS (
    SELECT 'no_invoice', voyage_id FROM typed_voyages ANTI JOIN typed_invoices USING (voyage_id)
    UNION ALL
    SELECT 'no_statement', voyage_id FROM typed_voyages ANTI JOIN stated_laytime USING (voyage_id)
    UNION ALL
    SELECT 'no_stem', voyage_id FROM typed_voyages ANTI JOIN typed_stems USING (voyage_id)
    UNION ALL
    SELECT 'unknown_vessel', imo_number
    FROM typed_voyages ANTI JOIN typed_vessels USING (imo_number)
    UNION ALL
    SELECT 'orphan_invoice', voyage_id FROM typed_invoices ANTI JOIN typed_voyages USING (voyage_id)
    UNION ALL
    SELECT 'orphan_statement', voyage_id
    FROM stated_laytime ANTI JOIN typed_voyages USING (voyage_id)
    UNION ALL
    SELECT 'orphan_stem', voyage_id FROM typed_stems ANTI JOIN typed_voyages USING (voyage_id)
    UNION ALL
    SELECT 'orphan_bill', voyage_id FROM typed_bills ANTI JOIN typed_voyages USING (voyage_id)
    UNION ALL
    SELECT 'no_usable_claim', voyage_id FROM typed_statements WHERE amount_source = 'unresolved'
    UNION ALL
    SELECT 'unknown_currency', currency FROM usd_bills WHERE rate IS NULL
)
SELECT problem, ref, count(*) AS row_count FROM problems WHERE ref IS NOT NULL GROUP BY ALL
