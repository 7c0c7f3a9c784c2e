SELECT coalesce(score, 0) AS score, count(*) AS positions,
    count(*) FILTER (voyage_id = voy_ref) AS correct, count(*) FILTER (is_ambiguous) AS ambiguous
FROM best_matches
WHERE voy_ref IN (SELECT voyage_id FROM typed_voyages)
GROUP BY 1
