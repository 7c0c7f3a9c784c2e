WITH dates AS (
    SELECT *, greatest(end_date - start_date, 1) AS covered,
        start_date + unnest(range(greatest(end_date - start_date, 1)))::INT AS sailed_on
    FROM fact_voyage_leg
    WHERE start_date IS NOT NULL
)
SELECT imo_number, strftime(sailed_on, '%Y-%m') AS accrual_month, count(*) AS leg_dates,
    sum(allocated_freight_usd / covered) AS freight_usd,
    sum((bunker_cost_usd + port_cost_usd + canal_transit_usd + coalesce(demurrage_cost_usd, 0))
        / covered) AS cost_usd
FROM dates
GROUP BY ALL
