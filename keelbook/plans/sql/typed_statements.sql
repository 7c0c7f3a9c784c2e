SELECT s.* EXCLUDE (amount_usd, nor_tendered, commencement), c.amount_usd, c.amount_source,
    e.nor_at AS nor_tendered, e.commencement_at AS commencement, e.nor_date, e.commencement_date
FROM stated_laytime s
JOIN clean_laytime c USING (row_no)
JOIN normalize_event_dates e USING (row_no)
