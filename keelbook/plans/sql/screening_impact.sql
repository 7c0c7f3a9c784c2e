WITH invoiced AS (
    SELECT voyage_id, max(gross_freight_usd) AS freight FROM typed_invoices GROUP BY ALL
)
SELECT verdict, count(*) AS voyage_rows, coalesce(sum(freight), 0) AS gross_freight_usd,
    coalesce(sum(bunker_cost_usd), 0) AS bunker_cost_usd
FROM screen_voyages s
LEFT JOIN invoiced i ON i.voyage_id = s.voyage_id AND verdict <> 'repeated_id'
LEFT JOIN bunker_by_voyage b ON b.voyage_id = s.voyage_id AND verdict <> 'repeated_id'
GROUP BY verdict
