WITH latest AS (
    SELECT * FROM typed_invoices
    WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_no DESC) = 1
), month_ends AS (
    SELECT last_day(DATE '2022-01-01' + to_months(n::INT)) AS month_end FROM range(36) months (n)
)
SELECT month_end, charterer,
    CASE
        WHEN month_end - invoice_date > 90 THEN '91+'
        WHEN month_end - invoice_date > 60 THEN '61-90'
        WHEN month_end - invoice_date > 30 THEN '31-60'
        ELSE '0-30'
    END AS age_band,
    count(*) AS invoices, sum(gross_freight_usd) AS open_usd
FROM latest
JOIN month_ends ON invoice_date <= month_end AND (payment_date IS NULL OR payment_date > month_end)
WHERE charterer IS NOT NULL AND gross_freight_usd IS NOT NULL
GROUP BY ALL
