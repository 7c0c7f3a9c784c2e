SELECT row_no, voyage_id, score, is_ambiguous FROM best_matches WHERE voy_ref IS NULL
