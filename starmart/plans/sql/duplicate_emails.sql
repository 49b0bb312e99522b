-- Email addresses held by several accounts once trimmed and lower-cased.
SELECT lower(trim(email)) AS email_normal, COUNT(*) AS accounts, list_sort(list(id)) AS ids,
       COUNT(*) > COUNT(DISTINCT email) AS exact_duplicates
FROM shop_users WHERE email IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2
