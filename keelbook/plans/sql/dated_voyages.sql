SELECT *, (actual_load_date - DATE '0001-01-01') - trunc(ballast_days) AS start_day,
    CASE WHEN start_day BETWEEN 0 AND DATE '9999-12-31' - DATE '0001-01-01'
        THEN DATE '0001-01-01' + start_day::INT END AS ballast_start
FROM staged_voyages
