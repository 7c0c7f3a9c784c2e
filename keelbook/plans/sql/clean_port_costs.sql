SELECT * REPLACE (
    regexp_replace(
        coalesce(port, ''), '(?i)^[\s\v\x85\pZ]*(na|n/a|null|none)?[\s\v\x85\pZ]*$', 'STS') AS port)
FROM port_costs
