SELECT leg_id, voyage_id, vessel_name, charterer_name, cargo_grade, o.port_name AS origin_port,
    d.port_name AS destination_port, start_date, end_date, tce, est_tce
FROM fact_voyage_leg
LEFT JOIN dim_vessel USING (imo_number)
JOIN dim_charterer USING (charterer_id)
JOIN dim_cargo USING (cargo_id)
JOIN dim_port o ON o.port_id = origin_port_id
JOIN dim_port d ON d.port_id = destination_port_id
