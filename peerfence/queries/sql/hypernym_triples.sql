SELECT ${triple} FROM triples WHERE predicate = 'http://lex.example/hypernym'
