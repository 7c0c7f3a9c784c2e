SELECT row_number() OVER (ORDER BY charterer)::INT AS charterer_id, charterer AS charterer_name
FROM typed_voyages
WHERE charterer IS NOT NULL
GROUP BY charterer
