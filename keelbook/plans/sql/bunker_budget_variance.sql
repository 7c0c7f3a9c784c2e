WITH planned AS (
    SELECT voyage_id, upper(grade) AS grade, budget_mt, budget_usd_per_mt AS price
    FROM typed_budget
    WHERE voyage_id IS NOT NULL AND grade IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY voyage_id, upper(grade) ORDER BY row_no DESC) = 1
)
SELECT b.voyage_id, b.grade, budget_mt, budget_mt * price AS budget_usd,
    coalesce(sum(quantity_mt), 0) AS stem_mt, coalesce(sum(total_cost_usd), 0) AS stem_usd,
    round((stem_mt - budget_mt) * price, 2) AS quantity_effect_usd,
    round(stem_usd - stem_mt * price, 2) AS price_effect_usd
FROM planned b
LEFT JOIN typed_stems s ON s.voyage_id = b.voyage_id AND upper(s.grade) = b.grade
    AND quantity_mt IS NOT NULL AND total_cost_usd IS NOT NULL
WHERE budget_mt IS NOT NULL AND price IS NOT NULL
GROUP BY b.voyage_id, b.grade, budget_mt, price
