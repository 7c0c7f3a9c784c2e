SELECT t.row_no, t.budget_mt, t.budget_usd_per_mt, t.actual_mt, t.actual_usd_per_mt, t.variance_usd,
    (len(list_filter(
        [raw.budget_mt, raw.budget_usd_per_mt, raw.actual_mt, raw.actual_usd_per_mt,
            raw.variance_usd],
        lambda cell: NOT regexp_matches(
            cell, '(?i)^[\s\v\x85\pZ]*(na|n/a|null|none)?[\s\v\x85\pZ]*$')))
    - list_count(
        [t.budget_mt, t.budget_usd_per_mt, t.actual_mt, t.actual_usd_per_mt, t.variance_usd])
    )::INT AS unreadable_cells
FROM typed_budget t
JOIN bunker_budget raw USING (row_no)
