-- Every landed path classified by file name, with the state token and line count.
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name, COUNT(*) AS line_count, MIN(landed_at) AS landed_at
  FROM raw_lines GROUP BY path
)
SELECT path, file_name,
       suffix(file_name, '.json.gz') AND contains(file_name, 'review-') AS is_review,
       suffix(file_name, '.json.gz') AND contains(file_name, 'meta-') AS is_business,
       CASE WHEN suffix(file_name, '.json.gz') AND (contains(file_name, 'review-') OR contains(file_name, 'meta-'))
            THEN regexp_extract(split_part(file_name, '.', 1), '[^-]*$') END AS state,
       line_count, landed_at
FROM f
