SELECT p.* REPLACE (
        n.vessel AS vessel,
        regexp_replace(coalesce(disch_port, 'STS'), '(?i)^(na|n/a|null|none)$', 'STS')
            AS disch_port),
    p.vessel AS vessel_raw, n.imo_number
FROM typed_positions p
JOIN canonicalize_vessel_names n USING (row_no)
