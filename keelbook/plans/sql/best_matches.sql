SELECT row_no, voy_ref, if(score >= 85, voyage_id, NULL) AS voyage_id,
    if(score >= 85, score, NULL) AS score, if(score >= 85, is_ambiguous, false) AS is_ambiguous
FROM best_candidates
