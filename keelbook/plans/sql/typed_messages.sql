SELECT line_no,
    nullif(regexp_replace(
        COLUMNS(['message_id', 'received_at', 'from_addr', 'subject', 'body']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
FROM good_lines
