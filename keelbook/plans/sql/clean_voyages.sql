WITH rule AS (SELECT '(?i)^[\s\v\x85\pZ]*(na|n/a|null|none)?[\s\v\x85\pZ]*$' AS missing)
SELECT * REPLACE (
    regexp_replace(coalesce(discharge_port, ''), (FROM rule), 'STS') AS discharge_port,
    regexp_replace(coalesce(discharge_country, ''), (FROM rule), 'STS') AS discharge_country,
    regexp_replace(coalesce(discharge_region, ''), (FROM rule), 'STS') AS discharge_region)
FROM voyages
