SELECT grouping(cp_year, charterer, cargo_grade)::INT AS rolled_up,
    coalesce(cp_year, '(all)') AS cp_year, coalesce(charterer, '(all)') AS charterer,
    coalesce(cargo_grade, '(all)') AS cargo_grade, count(*) AS voyages,
    sum(gross_freight_usd) AS gross_freight_usd, sum(net_result_usd) AS net_result_usd,
    sum(total_days) AS total_days, avg(tce_usd) AS mean_tce_usd,
    sum(net_result_usd) / nullif(sum(total_days), 0) AS weighted_tce_usd
FROM (SELECT *, strftime(cp_date, '%Y') AS cp_year FROM dashboard_voyages)
GROUP BY CUBE (cp_year, charterer, cargo_grade)
HAVING count(*) > 0
