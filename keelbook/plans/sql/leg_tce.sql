WITH legs AS (
    SELECT *, '-L' AS suffix, laden_days AS leg_days, discharge_fees_usd AS port_cost_usd,
        discharge_canal_usd AS canal_transit_usd, nor_date <> actual_load_date AS bears_demurrage
    FROM accepted_voyages
    UNION ALL
    SELECT *, '-B', ballast_days, load_fees_usd, load_canal_usd, nor_date = actual_load_date
    FROM accepted_voyages
), allocated AS (
    SELECT voyage_id || suffix AS voyage_id, leg_days,
        gross_freight_usd * leg_days / (laden_days + ballast_days) AS allocated_freight_usd,
        bunker_cost_usd * leg_days / (laden_days + ballast_days) AS bunker_cost_usd,
        port_cost_usd, canal_transit_usd,
        CASE WHEN bears_demurrage THEN demurrage_cost_usd END AS demurrage_cost_usd
    FROM legs
)
SELECT *,
    (allocated_freight_usd - coalesce(demurrage_cost_usd, 0) - bunker_cost_usd - port_cost_usd
        - canal_transit_usd) / nullif(leg_days, 0) AS tce
FROM allocated
