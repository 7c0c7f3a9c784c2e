SELECT voyage_id, port, side, currency, min(port_call_id) AS first_call_id, count(*) AS bills,
    count(DISTINCT port_call_id) AS call_ids, any_value(fees_usd + canal_usd) AS bill_usd,
    bill_usd * (bills - 1) AS excess_usd
FROM usd_bills
WHERE voyage_id IS NOT NULL AND fees_usd + canal_usd > 0
GROUP BY voyage_id, port, side, currency, coalesce(agency_fee, 0), coalesce(pilotage, 0),
    coalesce(towage, 0), coalesce(port_dues, 0), coalesce(mooring, 0), coalesce(canal_transit, 0)
HAVING count(*) > 1
