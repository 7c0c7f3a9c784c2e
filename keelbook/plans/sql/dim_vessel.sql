SELECT imo_number, vessel_name, vessel_type, dwt_mt, build_year, flag_state,
    coalesce(scrubber_fitted = 'Y', false) AS scrubber_fitted
FROM typed_vessels
WHERE imo_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY imo_number ORDER BY row_no DESC) = 1
