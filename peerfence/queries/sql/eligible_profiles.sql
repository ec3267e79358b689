WITH ${stored_evidence} SELECT subject, array_to_string(token_list, ' ') AS tokens FROM eligible
