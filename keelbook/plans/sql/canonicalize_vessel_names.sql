WITH remainders AS (
    SELECT row_no, coalesce(
        CASE regexp_replace(vessel, '[\s\v\x85\pZ]', '', 'g')
            WHEN 'STR' THEN 'Star'
            WHEN 'POL' THEN 'Polaris'
            WHEN 'HRZ' THEN 'Horizon'
            WHEN 'APX' THEN 'Apex'
            WHEN 'Merdian' THEN 'Meridian'
        END,
        nullif(regexp_extract(vessel, '(?is)^t[-.\s\v\x85\pZ]+(.+)', 1), ''),
        CASE
            WHEN vessel ILIKE 'tarn_%'
                THEN regexp_replace(vessel[5:], '([a-z])([A-Z])', '\1 \2', 'g')
            WHEN vessel ILIKE 'tn_%' THEN vessel[3:]
            ELSE vessel
        END) AS remainder
    FROM typed_positions
), named AS (
    SELECT row_no, CASE WHEN remainder IS NOT NULL THEN array_to_string(['Tarn'] || [
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(remainder, '[^_\s\v\x85\pZ]+')], ' ') END AS vessel
    FROM remainders
)
SELECT row_no, vessel,
    (SELECT arg_max_null(v.imo_number, v.row_no) FROM typed_vessels v WHERE v.vessel_name = vessel)
        AS imo_number
FROM named
