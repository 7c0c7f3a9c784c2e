SELECT stem_date,
    nullif(regexp_replace(
        COLUMNS(['stem_id', 'voyage_id', 'imo_number', 'bunker_port', 'grade', 'supplier',
            'sts_stem']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    nullif(nullif(nullif(
        COLUMNS(['quantity_mt', 'price_usd_per_mt', 'total_cost_usd']),
        'nan'), 'inf'), '-inf')
FROM bunker_stems
