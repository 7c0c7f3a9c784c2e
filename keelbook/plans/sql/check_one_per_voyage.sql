WITH documents (table_name, voyage_id, document_id, row_no) AS (
    SELECT 'freight_invoices', voyage_id, invoice_id, row_no FROM typed_invoices
    UNION ALL SELECT 'laytime_statements', voyage_id, laytime_id, row_no FROM stated_laytime
)
SELECT table_name, voyage_id, count(*) AS row_count, count(DISTINCT document_id) AS document_ids,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM documents
WHERE voyage_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
