SELECT row_number() OVER (ORDER BY year(min(cp_date)) NULLS LAST, charterer)::INT AS charterer_id,
    charterer AS charterer_name, min(cp_date) AS first_cp_date, max(cp_date) AS last_cp_date
FROM typed_voyages
WHERE charterer IS NOT NULL
GROUP BY charterer
