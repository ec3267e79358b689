SELECT ${triple} FROM triples WHERE predicate = 'http://std.example/rdf#type'
