SELECT * REPLACE (upper(currency) AS currency), lower(port_type) AS side,
    CASE upper(currency)
        WHEN 'USD' THEN 1.0 WHEN 'EUR' THEN 1.07 WHEN 'AED' THEN 0.27 WHEN 'SGD' THEN 0.74
    END::DOUBLE AS rate,
    (coalesce(agency_fee, 0) + coalesce(pilotage, 0) + coalesce(towage, 0)
        + coalesce(port_dues, 0) + coalesce(mooring, 0)) * rate AS fees_usd,
    coalesce(canal_transit, 0) * rate AS canal_usd
FROM typed_bills
