WITH ${detection},
kept AS (
  SELECT *, ['<' || coalesce(array_to_string(
               [IF(regexp_matches(c, '[\x00-\x20<>"{}|^`\\]'), printf('\u%04X', unicode(c)), c)
                FOR c IN regexp_extract_all(iri, '(?s)[\w/:.#]+|.')], ''), '') || '>'
             FOR iri IN [subject, predicate, IF(kind_ok, '', object), datatype]] AS bracketed
  FROM statements ANTI JOIN outliers
    ON is_fact AND outliers.subject = subject_name AND property = predicate_name AND lexical = object)
SELECT DISTINCT concat_ws(' ',
  IF(starts_with(subject, '_:'), subject, bracketed[1]), bracketed[2],
  CASE object_kind
    WHEN 'blank' THEN object
    WHEN 'literal' THEN
      '"' || replace(replace(replace(replace(object, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'
      || CASE WHEN lang IS NOT NULL THEN '@' || lang WHEN datatype IS NOT NULL THEN '^^' || bracketed[4] ELSE '' END
    ELSE bracketed[3] END,
  '.') AS line_text
FROM kept
