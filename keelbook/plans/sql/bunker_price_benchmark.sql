WITH priced AS MATERIALIZED (
    SELECT * REPLACE (upper(grade) AS grade), row_number() OVER () AS n
    FROM typed_stems
    WHERE bunker_port IS NOT NULL AND grade IS NOT NULL AND stem_date IS NOT NULL
        AND quantity_mt > 0 AND price_usd_per_mt > 0
)
SELECT s.stem_id, s.bunker_port, s.grade, s.stem_date, s.price_usd_per_mt, count(p.n) AS peer_stems,
    sum(p.quantity_mt * p.price_usd_per_mt) / sum(p.quantity_mt) AS benchmark_usd_per_mt,
    s.price_usd_per_mt / benchmark_usd_per_mt AS price_ratio
FROM priced s
LEFT JOIN priced p ON p.bunker_port = s.bunker_port AND p.grade = s.grade
    AND p.stem_date >= s.stem_date - 30 AND p.stem_date < s.stem_date
GROUP BY s.n, s.stem_id, s.bunker_port, s.grade, s.stem_date, s.price_usd_per_mt
