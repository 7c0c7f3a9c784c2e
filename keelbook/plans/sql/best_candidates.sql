WITH scored AS (
    SELECT p.row_no, v.row_no AS voyage_row, v.voyage_id,
        25 + if(p.charterer = v.charterer, 25, 0)
            + if(p.load_port IS NOT DISTINCT FROM v.load_port, 15, 0)
            + if(p.disch_port = v.discharge_port, 15, 0)
            + if(p.grade = v.cargo_grade, 10, 0)
            + if(cargo_qty_mt > 0 AND abs(cargo_qty_mt - qty_mt) / cargo_qty_mt <= 0.02, 10, 0)
            AS score
    FROM standard_positions p
    JOIN staged_voyages v ON v.vessel_name = p.vessel AND v.voyage_id IS NOT NULL
), leaders AS (
    SELECT * FROM scored QUALIFY score = max(score) OVER (PARTITION BY row_no)
)
SELECT row_no, voy_ref, arg_min(voyage_id, voyage_row) AS voyage_id, max(score)::INT AS score,
    count(DISTINCT voyage_id) > 1 AS is_ambiguous
FROM standard_positions
LEFT JOIN leaders USING (row_no)
WHERE vessel IS NOT NULL AND charterer IS NOT NULL
GROUP BY row_no, voy_ref
