SELECT vessel_type, laden_days, ballast_days, sum(quantity_mt) AS fuel_mt
FROM first_voyages
JOIN typed_stems USING (voyage_id)
WHERE vessel_type IS NOT NULL AND laden_days IS NOT NULL AND ballast_days IS NOT NULL
GROUP BY voyage_id, vessel_type, laden_days, ballast_days
HAVING count(quantity_mt) = count(*)
