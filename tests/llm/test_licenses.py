"""Tests for license scanning. The copyright holders and modified licenses are fictional."""

import textwrap

import pytest
from pyspark.sql.functions import col, count_distinct, isnull

from docloom.frames import create_local_df
from docloom.llm.license_texts import APACHE_HEADER, FULL_TEXTS, MIT
from docloom.llm.licenses import (
    canonical_digest,
    build_license_catalog,
    read_licenses,
    scan_licenses,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    make_documents,
    add_colliding_columns,
)

BSD = FULL_TEXTS["BSD-3-Clause"]


@pytest.fixture(scope="module")
def scan(spark):
    def scan_texts(*texts):
        rows = (
            scan_licenses(make_documents(spark, *texts), build_license_catalog(spark))
            .orderBy("doc_id")
            .collect()
        )
        return [(row.license, row.notices) for row in rows]

    return scan_texts


def test_recognizes_every_license_regardless_of_line_wrapping(scan):
    cases = [
        (license_id, width) for license_id in FULL_TEXTS for width in range(25, 100)
    ]
    wrapped = [
        textwrap.fill(FULL_TEXTS[license_id], width, break_long_words=False)
        for license_id, width in cases
    ]
    assert scan(*wrapped) == [(license_id, [license_id]) for license_id, _ in cases]


def test_ignores_case_comment_markers_copyright_lines_numbering_and_spelling_variants(
    scan,
):
    variants = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Ruvo & Sons\r\n\r\n{MIT.upper()}": "MIT",
        f"/*\n * © Ada Quill\n{textwrap.indent(MIT, ' * ')} */": "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "): "MIT",
        f"Copyright 2001 Ruvo\nAll rights reserved.\n\n{BSD.replace('HOLDER OR', 'OWNER OR')}": "BSD-3-Clause",
        BSD.replace(
            "name of the copyright holder", "name of Ruvo,\n Inc."
        ): "BSD-3-Clause",
        "(C) 1999 Ruvo\n"
        + BSD.replace("1. ", " * ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii) "): "BSD-3-Clause",
        f"Copyright [yyyy] [name of copyright owner]\n\n{APACHE_HEADER.replace('http', 'https')}": "Apache-2.0",
    }
    assert scan(*variants) == [
        (license_id, [license_id]) for license_id in variants.values()
    ]


def test_modified_license_wording_is_not_recognized(scan):
    modified = (
        MIT.replace("is hereby", "is not hereby"),
        MIT + "For good only.",
        MIT[:-30],
        "Not released under MIT.",
    )
    assert scan(*modified) == [(None, [])] * 4


def test_detects_headers_and_notices_inside_documents(scan):
    source_file = f"# Copyright 2020 Ruvo\n{textwrap.indent(APACHE_HEADER, '# ', bool)}\nimport os\n"
    article = "Some prose.\nLicensed under CC BY-NC 4.0.\nMore.\n// SPDX-License-Identifier: MIT\nAll rights reserved."
    assert scan(
        source_file,
        article,
        "This work is licensed under the GNU General Public License, version 3.",
    ) == [
        (None, ["Apache-2.0"]),
        (None, ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]),
        ("GPL-3.0", ["GPL-3.0"]),
    ]


def test_catalog_has_no_digest_collisions(spark):
    digests_df = (
        build_license_catalog(spark)
        .groupBy(canonical_digest(col("text")))
        .agg(count_distinct("license_id"))
    )
    assert {
        (digest is None, license_count)
        for digest, license_count in digests_df.collect()
    } == {(False, 1)}


def test_file_catalog_handles_duplicate_blank_and_null_entries(spark, tmp_path):
    for filename, text in {
        "Own-2.txt": "Use it\nfreely.",
        "Own-1.txt": "USE IT FREELY",
        "Blank.txt": "--",
    }.items():
        (tmp_path / filename).write_text(text)
    catalog_df = read_licenses(spark, str(tmp_path))
    catalog_df = catalog_df.union(
        create_local_df(
            spark, [(None, "x"), ("y", None)], "license_id string, text string"
        )
    )
    result_df = scan_licenses(
        make_documents(spark, "Use it freely!", "", "x"), catalog_df
    ).drop("digest")
    assert_same_rows(result_df, [(0, "Own-1", ["Own-1"]), (1, None, []), (2, None, [])])


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = scan_licenses(
        add_colliding_columns(documents(spark, make_edge_case_rows()), "license"),
        build_license_catalog(spark),
    )
    expected = [
        (doc_id, not (text or "").strip(), None, [])
        for doc_id, text, *_ in set(make_edge_case_rows())
    ]
    assert_same_rows(result_df.withColumn("digest", isnull("digest")), expected)
    assert "Python" not in get_physical_plan(result_df)
    assert scan_licenses(make_documents(spark), build_license_catalog(spark)).isEmpty()
