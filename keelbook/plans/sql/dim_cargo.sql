SELECT row_number() OVER (ORDER BY cargo_grade)::INT AS cargo_id, cargo_grade
FROM typed_voyages
WHERE cargo_grade IS NOT NULL
GROUP BY cargo_grade
