-- graph -> statements, with local names and the outcome of each test
statements AS (
  SELECT *, regexp_extract(subject, '[^/]*$') AS subject_name,
         regexp_extract(predicate, '[^/]*$') AS predicate_name,
         regexp_extract(object, '[^/]*$') AS object_name,
         object_kind = 'literal' AS kind_ok,
         coalesce(datatype IN ('http://std.example/xsd#double', 'http://std.example/xsd#integer',
                               'http://std.example/xsd#nonNegativeInteger',
                               'http://kg.example/datatype/squareKilometre'), false) AS datatype_ok,
         NOT regexp_matches(predicate, 'wikiPageID|wikiPageRevisionID') AS predicate_ok,
         try_cast(regexp_extract(object, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
                  AS DOUBLE) AS number,
         coalesce(isfinite(number), false) AS number_ok,
         regexp_matches(object, '[\p{Nd}.]\PL*$') AS looks_numeric,
         kind_ok AND datatype_ok AND predicate_ok AS claims_number,
         claims_number AND number_ok AS is_fact,
         predicate = 'http://std.example/rdf#type'
           AND contains(object, 'http://kg.example/ontology') AS is_type,
         predicate = 'http://lex.example/hypernym' AS is_hypernym
  FROM graph)
