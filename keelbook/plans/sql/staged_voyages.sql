SELECT * EXCLUDE (discharge_port, discharge_country, discharge_region),
    regexp_replace(coalesce(COLUMNS('^discharge_'), 'STS'), '(?i)^(na|n/a|null|none)$', 'STS')
FROM typed_voyages
