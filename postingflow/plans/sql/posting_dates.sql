SELECT msg_id, time, post_date, CAST(date_diff('day', post_date, day) AS INTEGER) AS age_days
FROM (
  SELECT msg_id, time, day, CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t AS DATE)
    WHEN t = '刚刚' THEN day
    WHEN t = '昨天' THEN day - 1
    WHEN regexp_full_match(t, '[0-9]{1,3}天前') THEN day - CAST(regexp_extract(t, '^[0-9]+') AS INTEGER)
    WHEN regexp_full_match(t, '[0-9]{2}月[0-9]{2}日|发布于[0-9]{2}-[0-9]{2}') THEN list_min(list_transform(list_filter(
      list_transform([-1, 0, 1], lambda y: TRY_CAST(concat(year(day) + y, '-', regexp_extract(t, '([0-9]{2})\D([0-9]{2})', 1), '-',
                                                           regexp_extract(t, '([0-9]{2})\D([0-9]{2})', 2)) AS DATE)),
      lambda d: d IS NOT NULL), lambda d: {'far': abs(date_diff('day', d, day)), 'd': d})).d
    END AS post_date
  FROM (SELECT *, CAST(ts AS DATE) AS day, regexp_replace(time, '^\s+|\s+$', '', 'g') AS t
        FROM (SELECT * REPLACE (CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts) FROM postings))
)
