SELECT voyage_id, 2::BIGINT AS legs, total_days, gross_freight_usd AS allocated_freight_usd,
    bunker_cost_usd, port_cost_usd, canal_transit_usd, demurrage_cost_usd
FROM voyage_pnl
