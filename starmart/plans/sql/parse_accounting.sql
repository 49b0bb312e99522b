-- Per routed file and entity: lines, good lines and rejected lines.
-- Landed lines are routed by file name and parsed strictly: exactly one JSON object, the last of
-- repeated keys, no NaN or Infinity literals; fields are typed with Python-style falsy-to-NULL rules.
WITH landed AS (
  SELECT path, line_no, landed_at, line, regexp_extract(path, '[^/]*$') AS file_name,
         regexp_extract(split_part(regexp_extract(path, '[^/]*$'), '.', 1), '[^-]*$') AS state
  FROM raw_lines
),
routed AS (
  SELECT path, line_no, line, 'review' AS entity FROM landed WHERE suffix(file_name, '.json.gz') AND contains(file_name, 'review-')
  UNION ALL
  SELECT path, line_no, line, 'business' AS entity FROM landed WHERE suffix(file_name, '.json.gz') AND contains(file_name, 'meta-')
), routed_good AS (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '', 'g'), 'NaN|Infinity') ELSE false END AS good FROM routed
)
SELECT path, entity, COUNT(*) AS lines, COUNT(*) FILTER (WHERE good) AS good_lines, COUNT(*) FILTER (WHERE NOT good) AS rejected_lines
FROM routed_good GROUP BY path, entity
