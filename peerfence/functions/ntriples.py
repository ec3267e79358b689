"""Parse and serialize N-Triples lines, following the W3C RDF 1.1 N-Triples grammar."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerfence.functions.columns import ColumnOrName

_HEX = "[0-9A-Fa-f]"
_NO_SURROGATE = "(?![Dd][89A-Fa-f])"
_UNICODE_ESCAPE = (
    rf"\\(?:u{_NO_SURROGATE}|U(?:0000{_NO_SURROGATE}|000[1-9A-Fa-f]|0010)){_HEX}{{4}}"
)
# Java's regex engine checks single characters with one table lookup, but tests ranges separately.
_NOT_IN_IRI = "".join(rf"\x{code:02X}" for code in range(0x21)) + r'<>"{}|^`\\'
# Greedy quantifiers are faster than possessive ones in Java. The outer `*+` prevents backtracking.
_IRI = rf"(?:[^{_NOT_IN_IRI}]+|{_UNICODE_ESCAPE})*+"
_STRING = rf"""(?:[^"\\\n\r]+|\\[tbnrf"'\\]|{_UNICODE_ESCAPE})*+"""
_LANGUAGE = "[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
# Characters allowed in the first and subsequent positions of a blank node label.
_LABEL_START = (
    r"A-Za-z0-9_:\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}-\x{200D}"
    r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}"
    r"\x{10000}-\x{EFFFF}"
)
_LABEL_PART = _LABEL_START + r"\-\xB7\x{300}-\x{36F}\x{203F}-\x{2040}"
_LABEL = rf"[{_LABEL_START}](?:[{_LABEL_PART}.]*[{_LABEL_PART}])?"
_WHITESPACE = r"[ \t]*+"
_LINE_END = rf"{_WHITESPACE}(?:#.*+|\r)?\z"
_STATEMENT = (
    rf"{_WHITESPACE}(?:<({_IRI})>|(_:{_LABEL})){_WHITESPACE}<({_IRI})>{_WHITESPACE}"
    rf"(?:(<)({_IRI})>|((_):{_LABEL})"
    rf'|(")({_STRING})"{_WHITESPACE}(?:(\^\^){_WHITESPACE}<({_IRI})>|@({_LANGUAGE}))?)'
    rf"{_WHITESPACE}\.{_LINE_END}"
)
_PARTS_REPLACEMENT = "$1$2\n$3\n$5$6$9\n$11\n$12\n$4$7$8$10"

_ESCAPE_OR_PLAIN_RUN = r"\\u.{4}|\\U.{8}|\\.|[^\\]++"


def is_blank_or_comment(line: ColumnOrName) -> Column:
    """Check whether a line contains only spaces, tabs and an optional comment."""
    return F.regexp_like(line, F.lit(rf"(?s)\A{_LINE_END}"))


def split_statement(line: ColumnOrName) -> Column:
    """Split a line into `[subject, predicate, object, datatype, language, form]` with one match.

    Brackets and quotes are stripped; escape sequences are preserved. The object's form is `<`, `_`,
    `"` or, for a typed literal, `"^^`. All six are empty if the line is not exactly one statement.
    """
    return F.split(
        F.regexp_replace(line, rf"(?s)\A(?:{_STATEMENT}|.*+)", _PARTS_REPLACEMENT), "\n"
    )


def _unescape_segment(piece: Column) -> Column:
    escape_char = F.substr(piece, F.lit(2))
    # Prepend a BOM, or the decoder would treat an escaped U+FEFF as the BOM and drop it.
    byte_order_mark = F.lit("0000FEFF")
    code_point = F.concat(byte_order_mark, F.lpad(F.substr(piece, F.lit(3)), 8, "0"))
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(F.length(piece) > 2, F.decode(F.unhex(code_point), "UTF-32"))
        .otherwise(F.translate(escape_char, "tbnrf", "\t\b\n\r\f"))
    )


def unescape(text: Column) -> Column:
    """Decode each escape sequence in a well-formed term exactly once."""
    segments = F.regexp_extract_all(text, F.lit(_ESCAPE_OR_PLAIN_RUN), 0)
    return F.array_join(F.transform(segments, _unescape_segment), "")


def _format_iri(iri_col: str) -> Column:
    forbidden = F.lit(f"[{_NOT_IN_IRI}]")

    def escape(piece: Column) -> Column:
        unicode_escape = F.format_string("\\u%04X", F.ascii(piece))
        return F.when(F.regexp_like(piece, forbidden), unicode_escape).otherwise(piece)

    segments = F.regexp_extract_all(
        iri_col, F.lit(f"[{_NOT_IN_IRI}]|[^{_NOT_IN_IRI}]++"), 0
    )
    escaped = F.when(
        F.regexp_like(iri_col, forbidden),
        F.array_join(F.transform(segments, escape), ""),
    )
    return F.concat(F.lit("<"), F.coalesce(escaped, iri_col), F.lit(">"))


def _format_literal() -> Column:
    text = F.col("object")
    for character, escape in (
        ("\\", r"\\"),
        ('"', r"\""),
        ("\n", r"\n"),
        ("\r", r"\r"),
    ):
        text = F.replace(text, F.lit(character), F.lit(escape))
    suffix = F.coalesce(
        F.concat(F.lit("@"), "lang"),
        F.concat(F.lit("^^"), _format_iri("datatype")),
        F.lit(""),
    )
    return F.concat(F.lit('"'), text, F.lit('"'), suffix)


def format_statement() -> Column:
    """Serialize a row of a triple table as an N-Triples line."""
    subject = F.col("subject")
    kind = F.col("object_kind")
    return F.concat_ws(
        " ",
        F.when(subject.startswith("_:"), subject).otherwise(_format_iri("subject")),
        _format_iri("predicate"),
        F.when(kind == "literal", _format_literal())
        .when(kind == "blank", F.col("object"))
        .otherwise(_format_iri("object")),
        F.lit("."),
    )
