SELECT voyage_id, count(*) AS stems, coalesce(sum(total_cost_usd), 0) AS bunker_cost_usd,
    min(grade) AS bunker_grade
FROM typed_stems
WHERE voyage_id IS NOT NULL
GROUP BY ALL
