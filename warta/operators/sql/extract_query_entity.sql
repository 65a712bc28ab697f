WITH q AS (SELECT question_id, query, lower(replace(query, 'İ', 'i' || chr(775))) AS t FROM questions)
SELECT question_id,
  CASE WHEN contains(t, 'ihsg') THEN 'IHSG'
       WHEN contains(t, 'rupiah') THEN 'rupiah'
       WHEN contains(t, 'inflasi') THEN 'inflasi'
       WHEN contains(t, 'bi rate') THEN 'BI rate'
       WHEN contains(t, 'ojk') THEN 'OJK'
       WHEN contains(t, 'bank indonesia') THEN 'Bank Indonesia'
       ELSE nullif(regexp_extract(query, '([^ \t\n\r]+)[ \t\n\r]*$', 1), '') END AS entity
FROM q
