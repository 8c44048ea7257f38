"""Licence detection by matching digests of canonicalized text.

Canonicalization removes differences in case, line wrapping, comment markers, punctuation, list numbering, copyright
lines and a few spellings. A text matches a known licence if and only if the SHA-256 of its canonical form is in the
catalog. Any other change, such as an added "not", prevents a match. All logic uses DataFrame expressions, and texts are
never shuffled.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from docloom.frames import broadcast_if_small, create_local_df
from docloom.llm import license_texts
from docloom.llm.frames import column

# Maps spelling variants (or their stems) found in licences to a canonical spelling.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# These patterns expect lowercase text with a line feed before every line. A copyright line must have a symbol, year or
# year placeholder, to distinguish it from a sentence wrapped just before the word "copyright". A list number must start
# a paragraph or follow the end of a clause, regardless of line wrapping.
_LINE_START = r"\n[^\p{L}\p{N}\n©]*+"
_COPYRIGHT = r"(?:©|c\) *+\d{4}|copyright[ :]*+(?:©|\(c\)|\d{4}|[<\[{]y))[^\n\f]*+"
_CLAUSE_END = r"(?:[:.;]\s(?<=\p{L}{2}.\s)|\f)[^\p{L}\p{N}]{0,200}+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"

# Rules are applied in order: blank lines, copyright lines, list numbers, the "copyright owner" synonym, the holder's
# name in the BSD non-endorsement clause, and finally punctuation and spaces.
_NORMALIZATION_RULES = {
    r"\n[ \t]*+(?=\n)": "\f",
    rf"{_LINE_START}{_COPYRIGHT}(?:{_LINE_START}all rights reserved)?": "\n",
    rf"({_CLAUSE_END})(?:\d\d?[.)]|[a-z]\)|[ivx]++\))(?=\s)": "$1",
    f"copyright({_SEPARATOR_PATTERN})owner": "copyright$1holder",
    "neither the name of (?s:.){1,120}? nor the names".replace(
        " ", _SEPARATOR_PATTERN
    ): "neither its name nor the names",
    r"[^a-z0-9\n\f\p{L}\p{N}]++": "",
}


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the default ``license_id``/``text`` catalog of notices and short licences, with and without titles.

    Use :func:`read_licenses` to load longer licences from files, such as a checkout of the SPDX list.
    """
    rows = [*license_texts.FULL_TEXTS.items(), *license_texts.STATEMENTS.items()]
    for license_id, names in license_texts.LICENSE_NAMES.items():
        titles = [
            article + name
            for article in ("", "the ")
            for name in (license_id, f"{license_id} License", *names)
        ]
        notices = product(
            license_texts.NOTICE_SUBJECTS, license_texts.NOTICE_VERBS, ["under"], titles
        )
        texts = [f"SPDX-License-Identifier: {license_id}", *map(" ".join, notices)]
        if license_id in license_texts.FULL_TEXTS:
            texts += [
                f"{title}\n{license_texts.FULL_TEXTS[license_id]}" for title in titles
            ]
        rows += [(license_id, text) for text in texts]
    return create_local_df(spark, rows, "license_id string, text string")


def read_licenses(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read a licence catalog from a directory of files named ``LICENSE_ID.txt``."""
    files_df = spark.read.text(license_dir, wholetext=True, pathGlobFilter="*.txt")
    return files_df.selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license_id",
        "value AS text",
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the full canonicalized text, or null if that text is empty."""
    return _digest(_canonicalize_lines(text))


def scan_licenses(
    docs: DataFrame, catalog: DataFrame, *, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return the ``doc_id``, canonical ``digest``, ``license`` and ``notices`` of each document.

    ``license`` is the ID of the catalog entry matching the full document, or null. ``notices`` is a sorted list of the
    licences matching the document or any complete paragraph or line, such as a file header or footer. Catalog entries
    are deduplicated by digest, keeping the smallest ID. Entries with a null ID or empty canonical text are ignored.

    Texts are never truncated. A text that is null or empty after canonicalization has a null digest and no licence.
    Null document IDs are treated as regular values, and the output is deduplicated by ID and digest. Other columns are
    ignored. Empty input returns no rows.
    """
    catalog_digests_df = catalog.select(
        "license_id", canonical_digest(col("text")).alias("part_digest")
    ).dropna()
    lookup_df = broadcast_if_small(
        catalog_digests_df.groupBy("part_digest").agg(
            F.min("license_id").alias("license_id")
        )
    )

    canonical_df = docs.select(
        column(key).alias("doc_id"), _canonicalize_lines(column(text)).alias("lines")
    )
    hashed_df = canonical_df.withColumn("digest", _digest(col("lines")))
    # The leading null part represents the full text and reuses its digest. It also covers single-paragraph texts.
    paragraphs = when(col("lines").contains("\f"), split("lines", "\f")).otherwise(
        array()
    )
    exploded_parts = explode(concat(array(lit(None)), paragraphs, split("lines", "\n")))
    parts_df = hashed_df.select(
        "doc_id", "digest", exploded_parts.alias("part")
    ).select(
        "doc_id",
        "digest",
        isnull("part").alias("entire"),
        when(isnull("part"), col("digest"))
        .otherwise(_digest(col("part")))
        .alias("part_digest"),
    )
    matches_df = parts_df.join(lookup_df, "part_digest", "left").filter(
        "entire OR license_id IS NOT NULL"
    )
    return matches_df.groupBy("doc_id", "digest").agg(
        F.min(when(col("entire"), col("license_id"))).alias("license"),
        sort_array(collect_set("license_id")).alias("notices"),
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize text to letters and digits, preserving line feeds and separating paragraphs with form feeds."""
    text = concat(lit("\n"), lower(coalesce(text.cast("string"), lit(""))))
    for variant, canonical in {"\r\n": "\n", "\r": "\n", **SPELLING_VARIANTS}.items():
        text = replace(text, lit(variant), lit(canonical))
    for pattern, replacement in _NORMALIZATION_RULES.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _digest(lines: Column) -> Column:
    content = replace(replace(lines, lit("\n")), lit("\f"))
    return sha2(nullif(content, lit("")), 256)
