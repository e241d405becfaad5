SELECT regexp_replace(p.salary, '[0-9.]+', '9', 'g') AS pattern, count(*) AS postings,
       count(*) FILTER (WHERE s.msg_id IS NULL OR s.rejected) AS rejected
FROM postings p LEFT JOIN salaried s USING (msg_id) GROUP BY ALL
