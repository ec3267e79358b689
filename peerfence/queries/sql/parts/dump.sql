-- dump_lines -> parsed (one row per line) and dump (its statements)
matched_lines AS (
  SELECT *, regexp_extract(line_text,
    ('(?s)^ (IRI|BLANK) (IRI) (?:(IRI|BLANK)|(QUOTED) (?:\^\^ (IRI)|@(LANGUAGE))?) \. (?:#.*|\r)?$')
      .replace(' ', '[ \t]*')
      .replace('IRI', '<(?:[^\x00-\x20<>"{}|^`\\]|CODE)*>')
      .replace('BLANK', '_:[\pL0-9_:](?:[\pL\pM0-9_:.-]*[\pL\pM0-9_:-])?')
      .replace('QUOTED', '"(?:[^"\\\n\r]|\\[tbnrf"''\\]|CODE)*"')
      .replace('LANGUAGE', '[A-Za-z]+(?:-[A-Za-z0-9]+)*')
      .replace('CODE', '\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}'),
    ['s', 'p', 'node', 'text', 'datatype', 'lang']) AS found
  FROM dump_lines),
line_terms AS (
  SELECT *, [found.s, found.p, found.node, found.text, found.datatype, found.lang] AS raw
  FROM matched_lines),
line_pieces AS (
  SELECT *, [[CASE WHEN piece[1] <> '\' THEN piece
                   WHEN length(piece) = 2
                     THEN translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
                   WHEN ('0x' || piece[3:])::BIGINT NOT BETWEEN 55296 AND 57343
                        AND ('0x' || piece[3:])::BIGINT <= 1114111
                     THEN chr(('0x' || piece[3:])::INTEGER) END
              FOR piece IN regexp_extract_all(IF(term[1] IN ('<', '"'), term[2:-2], term),
                                              '\\u.{4}|\\U.{8}|\\.|[^\\]+')]
             FOR term IN raw] AS pieces
  FROM line_terms),
parsed AS (
  SELECT line_id, file_name,
         CASE WHEN raw[1] <> '' AND list_count(flatten(pieces)) = len(flatten(pieces)) THEN 'statement'
              WHEN regexp_full_match(line_text, '(?s)[ \t]*(#.*|\r)?') THEN 'skipped'
              ELSE 'malformed' END AS line_kind,
         terms[1] AS subject, terms[2] AS predicate, terms[3] || terms[4] AS object,
         CASE raw[3][1] WHEN '<' THEN 'iri' WHEN '_' THEN 'blank' ELSE 'literal' END AS object_kind,
         IF(raw[5] <> '', terms[5], NULL) AS datatype, nullif(terms[6], '') AS lang
  FROM (SELECT *, [coalesce(array_to_string(term, ''), '') FOR term IN pieces] AS terms FROM line_pieces)),
dump AS (SELECT * FROM parsed WHERE line_kind = 'statement')
