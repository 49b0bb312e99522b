-- Per category listed by any business row: businesses, their reviews and mean rating.
-- Landed lines are routed by file name and parsed strictly: exactly one JSON object, the last of
-- repeated keys, no NaN or Infinity literals; fields are typed with Python-style falsy-to-NULL rules.
WITH landed AS (
  SELECT path, line_no, landed_at, line, regexp_extract(path, '[^/]*$') AS file_name,
         regexp_extract(split_part(regexp_extract(path, '[^/]*$'), '.', 1), '[^-]*$') AS state
  FROM raw_lines
),
review_objects AS (
  SELECT path, line_no, landed_at, line, state, list_zip(json_keys(line), json_extract(line, '$.*')) AS kv
  FROM landed
  WHERE suffix(file_name, '.json.gz') AND contains(file_name, 'review-')
    AND json_valid(line) AND json_type(line) = 'OBJECT' AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '', 'g'), 'NaN|Infinity')
), review_fields AS (
  SELECT path, line_no, landed_at, line, state,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'user_id'), lambda x: x[2])) AS j_user_id,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'name'), lambda x: x[2])) AS j_name,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'gmap_id'), lambda x: x[2])) AS j_gmap_id,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'text'), lambda x: x[2])) AS j_text,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'rating'), lambda x: x[2])) AS j_rating,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'time'), lambda x: x[2])) AS j_time,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'resp'), lambda x: x[2])) AS j_resp,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'pics'), lambda x: x[2])) AS j_pics
  FROM review_objects
), reviews AS (
  SELECT path, line_no, landed_at, line, state, j_resp,
    CASE WHEN json_type(j_user_id) = 'VARCHAR' THEN json_extract_string(j_user_id, '$') END AS user_id,
    CASE WHEN json_type(j_name) = 'VARCHAR' THEN json_extract_string(j_name, '$') END AS name,
    CASE WHEN json_type(j_gmap_id) = 'VARCHAR' THEN json_extract_string(j_gmap_id, '$') END AS gmap_id,
    CASE WHEN json_type(j_text) = 'VARCHAR' THEN json_extract_string(j_text, '$') END AS text,
    CASE WHEN json_type(j_rating) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(j_rating AS DOUBLE) <> 0 THEN CAST(j_rating AS DOUBLE)
         WHEN json_type(j_rating) = 'VARCHAR' AND json_extract_string(j_rating, '$') <> '' THEN TRY_CAST(json_extract_string(j_rating, '$') AS DOUBLE) END AS rating,
    CASE WHEN json_type(j_time) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j_time AS BIGINT)
         WHEN json_type(j_time) = 'VARCHAR' AND regexp_matches(json_extract_string(j_time, '$'), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(json_extract_string(j_time, '$')) AS BIGINT) END AS review_time,
    COALESCE(json_type(j_resp) = 'OBJECT' AND COALESCE(CASE json_type(j_resp, '$.text') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN CAST(json_extract(j_resp, '$.text') AS BOOLEAN)
      WHEN 'VARCHAR' THEN json_extract_string(j_resp, '$.text') <> '' WHEN 'ARRAY' THEN json_array_length(json_extract(j_resp, '$.text')) > 0
      WHEN 'OBJECT' THEN CAST(json_extract(j_resp, '$.text') AS VARCHAR) <> '{}' ELSE CAST(json_extract(j_resp, '$.text') AS DOUBLE) <> 0 END, false), false) AS has_response,
    COALESCE(CASE json_type(j_pics, '$') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN CAST(json_extract(j_pics, '$') AS BOOLEAN)
      WHEN 'VARCHAR' THEN json_extract_string(j_pics, '$') <> '' WHEN 'ARRAY' THEN json_array_length(json_extract(j_pics, '$')) > 0
      WHEN 'OBJECT' THEN CAST(json_extract(j_pics, '$') AS VARCHAR) <> '{}' ELSE CAST(json_extract(j_pics, '$') AS DOUBLE) <> 0 END, false) AS has_picture
  FROM review_fields
),
business_objects AS (
  SELECT path, line_no, landed_at, line, state, list_zip(json_keys(line), json_extract(line, '$.*')) AS kv
  FROM landed
  WHERE suffix(file_name, '.json.gz') AND contains(file_name, 'meta-')
    AND json_valid(line) AND json_type(line) = 'OBJECT' AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '', 'g'), 'NaN|Infinity')
), business_fields AS (
  SELECT path, line_no, landed_at, line, state,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'name'), lambda x: x[2])) AS j_name,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'address'), lambda x: x[2])) AS j_address,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'url'), lambda x: x[2])) AS j_url,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'gmap_id'), lambda x: x[2])) AS j_gmap_id,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'description'), lambda x: x[2])) AS j_description,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'longitude'), lambda x: x[2])) AS j_longitude,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'latitude'), lambda x: x[2])) AS j_latitude,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'category'), lambda x: x[2])) AS j_category,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'avg_rating'), lambda x: x[2])) AS j_avg_rating,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'num_of_reviews'), lambda x: x[2])) AS j_num_of_reviews,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'price'), lambda x: x[2])) AS j_price,
    list_last(list_transform(list_filter(kv, lambda x: x[1] = 'hours'), lambda x: x[2])) AS j_hours
  FROM business_objects
), businesses AS (
  SELECT path, line_no, landed_at,
    CASE WHEN json_type(j_name) = 'VARCHAR' THEN json_extract_string(j_name, '$') END AS business_name,
    CASE WHEN json_type(j_address) = 'VARCHAR' THEN json_extract_string(j_address, '$') END AS address,
    CASE WHEN json_type(j_url) = 'VARCHAR' THEN json_extract_string(j_url, '$') END AS url,
    CASE WHEN json_type(j_gmap_id) = 'VARCHAR' THEN json_extract_string(j_gmap_id, '$') END AS gmap_id,
    state,
    CASE WHEN json_type(j_description) = 'VARCHAR' THEN json_extract_string(j_description, '$') END AS description,
    CASE WHEN json_type(j_longitude) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(j_longitude AS DOUBLE) <> 0 THEN CAST(j_longitude AS DOUBLE)
         WHEN json_type(j_longitude) = 'VARCHAR' AND json_extract_string(j_longitude, '$') <> '' THEN TRY_CAST(json_extract_string(j_longitude, '$') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j_latitude) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(j_latitude AS DOUBLE) <> 0 THEN CAST(j_latitude AS DOUBLE)
         WHEN json_type(j_latitude) = 'VARCHAR' AND json_extract_string(j_latitude, '$') <> '' THEN TRY_CAST(json_extract_string(j_latitude, '$') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j_category) = 'ARRAY' AND json_array_length(j_category) > 0 THEN array_to_string(list_filter(
           list_transform(json_extract(j_category, '$[*]'), lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END),
           lambda v: v IS NOT NULL), ', ') END AS category,
    CASE WHEN json_type(j_avg_rating) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(j_avg_rating AS DOUBLE) <> 0 THEN CAST(j_avg_rating AS DOUBLE)
         WHEN json_type(j_avg_rating) = 'VARCHAR' AND json_extract_string(j_avg_rating, '$') <> '' THEN TRY_CAST(json_extract_string(j_avg_rating, '$') AS DOUBLE) END AS avg_rating,
    CASE WHEN json_type(j_num_of_reviews) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j_num_of_reviews AS BIGINT) END AS num_of_reviews,
    CASE WHEN json_type(j_price) = 'VARCHAR' THEN json_extract_string(j_price, '$') END AS price,
    CASE WHEN json_type(j_hours) = 'ARRAY' THEN TRY_CAST(j_hours AS VARCHAR[][]) END AS hours
  FROM business_fields
), cats AS (
  SELECT DISTINCT gmap_id, unnest(string_split(category, ', ')) AS category
  FROM businesses WHERE gmap_id IS NOT NULL AND category IS NOT NULL
)
SELECT c.category, COUNT(DISTINCT c.gmap_id) AS businesses, COUNT(r.gmap_id) AS reviews, AVG(r.rating) AS avg_rating
FROM cats c LEFT JOIN reviews r ON r.gmap_id = c.gmap_id GROUP BY c.category
