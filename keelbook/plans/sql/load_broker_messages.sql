SELECT * EXCLUDE byte_offset FROM good_lines
