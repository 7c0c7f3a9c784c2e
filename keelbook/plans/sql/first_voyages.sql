SELECT * FROM typed_voyages
WHERE voyage_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY voyage_id ORDER BY row_no) = 1
