SELECT file_id, dir, file_name,
       (dir = 'incoming' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')) AS readable,
       CAST(len(ls) AS BIGINT) AS lines,
       CAST(len(list_filter(ls, lambda l: l = 'job_name,company_name,degree,company_size,area,job_type,salary,exp,time,url')) AS BIGINT) AS header_lines,
       CAST(len(list_filter(ls, lambda l: len(string_split(regexp_replace(l, ',+$', ''), ',')) < 10)) AS BIGINT) AS short_lines,
       contains(content, chr(13) || chr(10)) AS crlf,
       epoch_us(modified_ts) - epoch_us(created_ts) > 60000000 AS late_write
FROM (
  SELECT *, CASE WHEN body0 = '' THEN []::VARCHAR[]
                 ELSE string_split_regex(regexp_replace(body0, '\r?\n$', ''), '\r?\n') END AS ls
  FROM (SELECT *, regexp_replace(content, '^' || chr(65279), '') AS body0 FROM drop_files))
