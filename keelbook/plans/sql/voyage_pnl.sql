SELECT voyage_id, imo_number, cp_date, gross_freight_usd, bunker_cost_usd,
    load_fees_usd + discharge_fees_usd AS port_cost_usd,
    load_canal_usd + discharge_canal_usd AS canal_transit_usd,
    demurrage_cost_usd,
    bunker_cost_usd + port_cost_usd + canal_transit_usd + demurrage_cost_usd AS total_cost_usd,
    gross_freight_usd - total_cost_usd AS net_result_usd,
    laden_days + ballast_days AS total_days,
    net_result_usd / total_days AS tce_usd
FROM accepted_voyages
