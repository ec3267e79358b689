SELECT ${triple} FROM triples WHERE object_kind = 'literal'
