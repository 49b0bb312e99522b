-- Lines containing the letter a and lines containing the letter b.
SELECT COUNT(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       COUNT(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM raw_lines
