SELECT msg_id, salary,
       CASE WHEN ok THEN TRY_CAST(t.low AS DOUBLE) * yuan[coalesce(nullif(t.low_unit, ''), t.high_unit)] END AS pay_min,
       CASE WHEN ok THEN TRY_CAST(t.high AS DOUBLE) * yuan[coalesce(nullif(t.high_unit, ''), t.low_unit)] END AS pay_max,
       CASE WHEN ok THEN CASE t.per WHEN '/天' THEN 'day' WHEN '/年' THEN 'year' ELSE 'month' END END AS pay_period,
       CASE WHEN ok THEN TRY_CAST(t.payments AS INTEGER) END AS payments
FROM (
  SELECT *, t.low <> '' AND (t.low_unit <> '' OR t.high_unit <> '') AS ok,
         MAP {'千': 1000.0, 'K': 1000.0, 'k': 1000.0, '万': 10000.0, '元': 1.0} AS yuan
  FROM (
    SELECT msg_id, salary, regexp_extract(
             regexp_replace(regexp_replace(salary, '\s+', '', 'g'), '^约|-+$', '', 'g'),
             '^([0-9]+(?:\.[0-9]+)?)([千Kk万元]?)-([0-9]+(?:\.[0-9]+)?)([千Kk万元]?)(/天|/年)?(?:·([0-9]{1,2})薪)?$',
             ['low', 'low_unit', 'high', 'high_unit', 'per', 'payments']) AS t
    FROM postings
  )
)
