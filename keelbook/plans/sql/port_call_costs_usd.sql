SELECT port_call_id, voyage_id, port, side, call_date, currency, fees_usd, canal_usd FROM usd_bills
