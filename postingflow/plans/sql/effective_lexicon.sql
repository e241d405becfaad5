SELECT word,
       CAST(coalesce(arg_max_null(freq, (origin = 'custom', freq IS NOT NULL, freq)),
                     max(freq) FILTER (WHERE origin = 'base'), 1) AS BIGINT) AS freq,
       arg_max_null(tag, (origin = 'custom', freq IS NOT NULL, freq, tag IS NOT NULL, tag)) AS tag,
       arg_max(origin, (origin = 'custom', freq IS NOT NULL, freq)) AS origin
FROM (SELECT regexp_replace(word, '^\s+|\s+$', '', 'g') AS word, freq, tag, origin FROM lexicon)
WHERE word <> '' GROUP BY word
