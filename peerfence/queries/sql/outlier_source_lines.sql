WITH ${dump_evidence}, ${exact}
SELECT line_id, file_name, outliers.subject, property, lexical, statements.subject AS subject_term,
       predicate, datatype
FROM statements JOIN outliers
  ON is_fact AND outliers.subject = subject_name AND property = predicate_name AND lexical = object
