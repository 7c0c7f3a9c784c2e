WITH tokens AS (
    SELECT line_no, message_id, from_addr,
        unnest(regexp_extract_all(concat_ws(' ', subject, body), '[A-Za-z0-9]+')) AS token
    FROM typed_messages
    WHERE message_id IS NOT NULL
)
SELECT voyage_id, count(DISTINCT message_id) AS messages,
    count(DISTINCT lower(from_addr)) AS senders,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM first_voyages
LEFT JOIN tokens ON lower(token) = lower(voyage_id) AND strlen(token) = strlen(voyage_id)
GROUP BY voyage_id
