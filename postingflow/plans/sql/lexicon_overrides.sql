SELECT word, base_freq, custom_freq, (base_freq IS NULL OR custom_freq <> base_freq) AS changed FROM (
  SELECT word,
         max(freq) FILTER (WHERE origin = 'base') AS base_freq,
         CAST(coalesce(arg_max_null(freq, (origin = 'custom', freq IS NOT NULL, freq)),
                       max(freq) FILTER (WHERE origin = 'base'), 1) AS BIGINT) AS custom_freq,
         count(*) FILTER (WHERE origin = 'base') AS nb, count(*) FILTER (WHERE origin = 'custom') AS nc
  FROM (SELECT regexp_replace(word, '^\s+|\s+$', '', 'g') AS word, freq, origin FROM lexicon)
  WHERE word <> '' GROUP BY word)
WHERE nb > 0 AND nc > 0
