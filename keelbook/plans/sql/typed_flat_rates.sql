SELECT
    nullif(regexp_replace(
        COLUMNS(['load_port', 'discharge_port', 'rate_month']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    CASE WHEN isfinite(flat_rate_usd_per_mt) THEN flat_rate_usd_per_mt END AS flat_rate_usd_per_mt
FROM flat_rates
