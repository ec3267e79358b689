"""Licence detection by canonical digest, using built-in Spark expressions.

Each text is normalised, hashed, and joined to the digests of known licence texts. Normalisation
follows the SPDX matching guidelines. A licence with even one changed word does not match, since
that word may change its terms.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerfence.llm.columns import coalesce_text
from peerfence.llm.license_texts import default_catalogue
from peerfence.operators.joins import lookup_join
from peerfence.staging import stage_measured

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
BROADCAST_DIGESTS = 200_000

_MARGIN = r"[^\p{L}\p{N}\n(©]*+"
# Matching "copyright" alone is not enough: a wrapped line may start with "copyright notice".
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{]y)|\(c\)[ \t]*+\d{4}|©)[^\n]*+"
    rf"(?:\n{_MARGIN}all rights reserved)?"
)
# A wrapped line may start with a version such as "v. 2.0", which is not a list marker.
_LIST_MARKER = r"(?!v\.[ \t]\d)\(?(?:\d{1,2}|[a-z])[.)][ \t]"
_IGNORED_LINE_START = rf"\n{_MARGIN}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"


def _canonical_lines(text: Column) -> Column:
    """Normalise `text` to lowercase letters, digits and newlines, with canonical spelling."""
    text = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), _IGNORED_LINE_START, "\n"
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    # Most removed characters are spaces, which are cheaper to strip without a regex.
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")


def _digest(canonical_lines: Column) -> Column:
    return F.sha2(F.replace(canonical_lines, F.lit("\n")), 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the normalised `text`.

    Case, whitespace, punctuation, copyright lines and spelling variants are ignored.
    """
    return _digest(_canonical_lines(text))


def license_digests(catalogue: DataFrame) -> DataFrame:
    """Return the distinct `(digest, license_id)` rows of a `(license_id, text)` catalogue.

    Rows with a null id or no text left after normalisation are dropped.
    """
    return (
        catalogue.select(canonical_digest(F.col("text")).alias("digest"), "license_id")
        .filter(
            F.col("license_id").isNotNull() & (F.col("digest") != _digest(F.lit("")))
        )
        .distinct()
    )


def default_catalogue_table(spark: SparkSession) -> DataFrame:
    """Return the default catalogue as a `(license_id, text)` DataFrame that callers can extend."""
    entries = [
        {"license_id": license_id, "text": text}
        for license_id, text in default_catalogue()
    ]
    schema = "array<struct<license_id:string,text:string>>"
    parsed = F.from_json(F.lit(json.dumps(entries)), schema)
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(license_id, text)` from a folder with one `<id>` or `<id>.txt` file per licence."""
    # File names are URI-encoded, so escape literal plus signs to avoid decoding them as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(folder, wholetext=True).select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license_id"),
        F.col("value").alias("text"),
    )


def _passage_digests(docs: DataFrame) -> DataFrame:
    """Compute a `digest` for each full text (`passage` 0) and each of its paragraphs and lines."""
    text = coalesce_text()
    canonical = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        _canonical_lines(text).alias("lines"),
    )
    passages = F.concat(
        F.array("lines"), F.split("lines", "\n\n"), F.split("lines", "\n")
    )
    return canonical.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.array_distinct(passages)).alias("passage", "lines"),
    ).select("doc_id", "text_hash", "passage", _digest(F.col("lines")).alias("digest"))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return `doc_id`, `text_digest`, `text_license` and `license_ids` for each document.

    `text_license` is the licence matching the full text, or null. `license_ids` is the sorted array
    of licences matching the full text, a whole paragraph or a whole line, which detects notices in
    longer documents. `catalogue` holds known texts as `(license_id, text)` and defaults to the
    built-in catalogue. Up to `BROADCAST_DIGESTS` digests are broadcast, so only a small row per
    document is shuffled; a larger catalogue uses a shuffle join on the digest.

    A null text is treated as empty and matches nothing. Long texts are not truncated. If several
    licences share a text, all are listed and `text_license` is the minimum id. Rows with the same
    id (including null) and text are deduplicated. Empty input returns no rows. Other columns are
    ignored.
    """
    if catalogue is None:
        catalogue = default_catalogue_table(docs.sparkSession)
    known_digests, n_digests = stage_measured(license_digests(catalogue))
    if n_digests <= BROADCAST_DIGESTS:
        known_digests = F.broadcast(known_digests)
    is_full_text = F.col("passage") == 0
    return (
        lookup_join(_passage_digests(docs), known_digests, ["digest"], "left")
        .filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id", "text_hash")
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("text_digest"),
            F.min(F.when(is_full_text, F.col("license_id"))).alias("text_license"),
            F.sort_array(F.collect_set("license_id")).alias("license_ids"),
        )
        .drop("text_hash")
    )
