-- Landed lines containing the literal text 'Thanks'.
SELECT path, line_no, line FROM raw_lines WHERE contains(line, 'Thanks')
