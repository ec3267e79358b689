"""Column expressions for extracting RDF term names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerfence.functions.columns import ColumnOrName
from peerfence.settings import GraphTerms


def local_name(term: ColumnOrName) -> Column:
    """Strip everything through the last '/', if any. May return ''. Does not split on '#'."""
    return F.substring_index(term, "/", -1)


def term_name(column: str, terms: GraphTerms) -> Column:
    """Return a term's full IRI if `terms.full_iris` is set, otherwise its local name."""
    return F.col(column) if terms.full_iris else local_name(column)
