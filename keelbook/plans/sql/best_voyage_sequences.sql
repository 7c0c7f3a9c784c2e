WITH RECURSIVE lanes AS (
    SELECT v.ballast_origin AS port, v.discharge_port AS next_port,
        avg(net_result_usd - total_days * (
            SELECT sum(net_result_usd) / sum(total_days) FROM dashboard_voyages)) AS worth
    FROM dashboard_voyages
    JOIN accepted_voyages v USING (voyage_id)
    WHERE upper(v.ballast_origin) <> 'STS' AND upper(v.discharge_port) <> 'STS'
    GROUP BY ALL
    HAVING count(*) >= 2
), runs (port, length, worth) AS (
    SELECT port, 1, max(worth) FROM lanes GROUP BY port
    UNION ALL
    SELECT lanes.port, length + 1, max(lanes.worth + runs.worth)
    FROM lanes JOIN runs ON runs.port = lanes.next_port
    WHERE length < 6
    GROUP BY lanes.port, length
)
SELECT port, count(*) AS lanes, max(worth) AS best_lane_usd,
    (SELECT max(runs.worth) FROM runs WHERE runs.port = lanes.port) AS best_sequence_usd
FROM lanes
GROUP BY port
