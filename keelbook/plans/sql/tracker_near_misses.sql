SELECT row_no, voyage_id, score, is_ambiguous
FROM best_candidates
WHERE voy_ref IS NULL AND score BETWEEN 70 AND 84
