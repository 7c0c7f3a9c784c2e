WITH texts AS (
    SELECT DISTINCT unnest([nor_tendered, commencement]) AS written FROM stated_laytime
), events AS (
    SELECT written,
        CASE WHEN regexp_matches(written, '^\d{4}-\d\d-\d\d') AND written NOT LIKE '0000%'
            THEN try_cast(written[:10] AS DATE) END AS event_date,
        CASE
            WHEN length(written) = 10 THEN TIME '00:00:00'
            WHEN NOT regexp_matches(written[11:], '^[ T]([01]\d|2[0-3]):[0-5]\d') THEN NULL
            WHEN written[17] <> ':' THEN (written[12:16] || ':00')::TIME
            WHEN regexp_matches(written[18:], '^[0-5]\d') THEN written[12:19]::TIME
        END AS event_time
    FROM texts
)
SELECT row_no, n.event_date AS nor_date, n.event_date + n.event_time AS nor_at,
    c.event_date AS commencement_date, c.event_date + c.event_time AS commencement_at
FROM stated_laytime
LEFT JOIN events n ON n.written = nor_tendered
LEFT JOIN events c ON c.written = commencement
