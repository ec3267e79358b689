WITH ${stored_evidence} SELECT ${triple} FROM statements WHERE kind_ok AND datatype_ok
