WITH lines AS (
    SELECT byte_offset, row_number() OVER (ORDER BY byte_offset) AS line_no,
        try_cast(regexp_replace(raw_line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS JSON)
            AS line
    FROM broker_lines
)
SELECT byte_offset, line_no, line ->> 'message_id' AS message_id,
    line ->> 'received_at' AS received_at, line ->> 'from' AS from_addr,
    line ->> 'subject' AS subject, line ->> 'body' AS body
FROM lines
WHERE list_has_all(json_keys(line), ['message_id', 'received_at', 'from', 'subject', 'body'])
