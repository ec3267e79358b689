subject, predicate, object, object_kind, datatype, lang
