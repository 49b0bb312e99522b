-- Per business id, attributes with more than one value (NULL counts) across its lines.
-- Landed lines are routed by file name and parsed strictly: exactly one JSON object, the last of
-- repeated keys, no NaN or Infinity literals; fields are typed with Python-style falsy-to-NULL rules.
WITH landed AS (
  SELECT path, line_no, landed_at, line, regexp_extract(path, '[^/]*$') AS file_name,
         regexp_extract(split_part(regexp_extract(path, '[^/]*$'), '.', 1), '[^-]*$') AS state
  FROM raw_lines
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
), a AS (
  SELECT gmap_id, COUNT(*) AS lines,
    COUNT(DISTINCT {'v': address}) AS d_address,
    COUNT(DISTINCT {'v': business_name}) AS d_business_name,
    COUNT(DISTINCT {'v': category}) AS d_category,
    COUNT(DISTINCT {'v': description}) AS d_description,
    COUNT(DISTINCT {'v': hours}) AS d_hours,
    COUNT(DISTINCT {'v': latitude}) AS d_latitude,
    COUNT(DISTINCT {'v': longitude}) AS d_longitude,
    COUNT(DISTINCT {'v': price}) AS d_price,
    COUNT(DISTINCT {'v': state}) AS d_state,
    COUNT(DISTINCT {'v': url}) AS d_url,
    COUNT(DISTINCT {'address': address, 'business_name': business_name, 'category': category, 'description': description, 'hours': hours, 'latitude': latitude, 'longitude': longitude, 'price': price, 'state': state, 'url': url}) AS n_versions
  FROM businesses WHERE gmap_id IS NOT NULL GROUP BY gmap_id
), c AS (
  SELECT gmap_id, lines, n_versions, list_filter([CASE WHEN d_address > 1 THEN 'address' END, CASE WHEN d_business_name > 1 THEN 'business_name' END, CASE WHEN d_category > 1 THEN 'category' END, CASE WHEN d_description > 1 THEN 'description' END, CASE WHEN d_hours > 1 THEN 'hours' END, CASE WHEN d_latitude > 1 THEN 'latitude' END, CASE WHEN d_longitude > 1 THEN 'longitude' END, CASE WHEN d_price > 1 THEN 'price' END, CASE WHEN d_state > 1 THEN 'state' END, CASE WHEN d_url > 1 THEN 'url' END], lambda x: x IS NOT NULL) AS conflicting FROM a
)
SELECT gmap_id, lines, conflicting, n_versions FROM c WHERE len(conflicting) > 0
