SELECT voyage_id, cp_date, vessel_name, charterer, cargo_grade, load_port, discharge_port,
    net_result_usd, tce_usd
FROM dashboard_voyages
WHERE cp_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    AND tce_usd BETWEEN 0 AND 150000
    AND cargo_grade IN ('Oskarel Light', 'Oskarel Heavy', 'Dunmarrow Sour', 'Kestrava Condensate')
    AND charterer IN ('Orrivane Energy', 'Quillmere Trading', 'Évrane Pétrole',
        'Fennwyke Oil, Ltd', 'L''Ombrelle Fuels')
    AND load_port IN ('Port Oskarel', 'Velmora', 'São Tirvel', 'Cap d''Orvane')
