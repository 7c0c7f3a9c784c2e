SELECT voy_ref, row_no, est_tce_usd_day
FROM clean_open_positions
WHERE voy_ref IS NOT NULL AND est_tce_usd_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY voy_ref ORDER BY row_no DESC) = 1
