WITH occupied AS (
    SELECT imo_number, voyage_id, unnest(range(
        (actual_load_date - DATE '1970-01-01') - trunc(ballast_days)::BIGINT,
        actual_discharge_date - DATE '1970-01-01')) AS day_no
    FROM first_voyages
    WHERE imo_number IS NOT NULL
), days AS (
    SELECT imo_number, count(*) AS under_way,
        day_no - lag(day_no, 1, day_no - 1) OVER (PARTITION BY imo_number ORDER BY day_no) - 1
            AS idle_before
    FROM occupied
    GROUP BY imo_number, day_no
), sailed AS (
    SELECT imo_number, count(DISTINCT voyage_id) AS voyages FROM occupied GROUP BY ALL
)
SELECT imo_number, voyages, count(*) AS employed_days,
    count(*) FILTER (under_way > 1) AS overlap_days, sum(idle_before)::BIGINT AS idle_days,
    max(idle_before) AS longest_idle_days,
    employed_days / (employed_days + idle_days) AS utilisation
FROM days
JOIN sailed USING (imo_number)
GROUP BY imo_number, voyages
