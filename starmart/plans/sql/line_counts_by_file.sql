-- Per landed file: lines, lines with a, lines with b.
SELECT path, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       COUNT(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM raw_lines GROUP BY path
