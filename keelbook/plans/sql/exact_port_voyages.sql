SELECT port, if(grouping(call_year) = 1, 'all', call_year) AS period, count(*) AS bills,
    count(DISTINCT voyage_id) AS voyages
FROM (SELECT *, strftime(call_date, '%Y') AS call_year FROM typed_bills)
WHERE voyage_id IS NOT NULL
GROUP BY port, ROLLUP (call_year)
HAVING period IS NOT NULL
