"""Test which text variations license matching accepts and which it rejects."""

import textwrap

from peerfence.llm import licenses
from peerfence.llm.license_texts import default_catalogue
from peerfence.llm.licenses import read_catalogue, scan_licenses
from tests.helpers import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    get_physical_plan,
    generate_prose,
    uses_python_workers,
    assert_same_multiset,
)

MIT, BSD = (
    next(text for license_id, text in default_catalogue() if license_id == target_id)
    for target_id in ("MIT", "BSD-3-Clause")
)


def collect_license_matches(spark, texts, catalogue_df=None):
    result_df = scan_licenses(
        documents(spark, list(enumerate(texts))), catalogue_df
    ).sort("doc_id")
    return [(row.text_license, row.license_ids) for row in result_df.collect()]


def test_full_text_match_ignores_layout_copyright_and_spelling_variants(spark):
    # The copyright holders are fictional.
    variants = {
        MIT.upper(): "MIT",
        "The MIT Licence\r\n\r\nCopyright (c) 2031 An Org\r\n"
        + MIT.replace("\n", "\r\n"): "MIT",
        "© Somebody\n"
        + MIT.replace('"', "”").replace("sublicense", "sub-licence"): "MIT",
        textwrap.indent(textwrap.fill(MIT, 17), "// "): "MIT",
        "Copyright 1999-2004 A & B.\nAll rights reserved.\n" + BSD: "BSD-3-Clause",
        BSD.replace("1.", " *")
        .replace("2.", "(b)")
        .replace("HOLDER", "OWNER"): "BSD-3-Clause",
        BSD.replace(" and ", " & "): "BSD-3-Clause",
    }
    assert collect_license_matches(spark, variants) == [
        (name, [name]) for name in variants.values()
    ]


def test_modified_or_partial_licenses_do_not_match(spark):
    modified_texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "No commercial use.",
        MIT[:400],
    ]
    assert (
        collect_license_matches(
            spark, [*modified_texts, "Not released under the MIT License."]
        )
        == [(None, [])] * 4
    )


def test_finds_line_and_paragraph_notices_in_long_texts(spark):
    wrapped_notice = (
        "This work is licensed under the\nGNU General Public Licence, version 3."
    )
    text = f"{generate_prose(1, 40_000)}\n\n{wrapped_notice}\n \n{generate_prose(2, 50)}\n# SPDX-License-Identifier: MIT"
    assert collect_license_matches(spark, [text]) == [(None, ["GPL-3.0-only", "MIT"])]


def test_source_headers_match_in_any_comment_style_and_width(spark):
    headers = {
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License "
        "at https://www.apache.org/licenses/LICENSE-2.0",
        "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify "
        "it under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation; either version 2.1 of the License, or (at your option) any later "
        "version.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
        "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    }
    # The copyright holder is fictional.
    files = {
        textwrap.indent(
            f"Copyright 2031 An Org\n{textwrap.fill(header, width)}\n", comment_prefix
        )
        + f"{comment_prefix}\nrun(main)": name
        for name, header in headers.items()
        for width in range(50, 100, 5)
        for comment_prefix in ("# ", " * ", "// ")
    }
    assert collect_license_matches(spark, files) == [
        (None, [name]) for name in files.values()
    ]
    single_version_header = headers["LGPL-2.1-or-later"].split(", or")[0]
    assert collect_license_matches(spark, [single_version_header]) == [(None, [])]


def test_reads_catalogue_from_license_directory(spark, tmp_path):
    # The licenses are fictional.
    (tmp_path / "Open-1.0+.txt").write_text("Use it.\n\nShare it.\n")
    (tmp_path / "House rules").write_text("Keep it here.")
    catalogue_df = read_catalogue(spark, str(tmp_path))
    assert collect_license_matches(
        spark, ["USE IT, share it", "Keep it here!", "Use it."], catalogue_df
    ) == [
        ("Open-1.0+", ["Open-1.0+"]),
        ("House rules", ["House rules"]),
        (None, []),
    ]


def test_handles_edge_case_catalogue_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_DIGESTS", 0)
    records = [("B", "Use it."), ("A", "use IT"), ("A", "use it")]
    records += [("C", ""), ("D", None), (None, "x")]
    catalogue_df = make_df(spark, "license_id string, text string", records)
    no_match = (None, [])
    assert collect_license_matches(spark, ["Use it!", "", "x"], catalogue_df) == [
        ("A", ["A", "B"]),
        no_match,
        no_match,
    ]
    assert collect_license_matches(spark, ["Use it!"], catalogue_df.limit(0)) == [
        no_match
    ]


def test_edge_case_rows_are_deduplicated_and_unmatched(spark):
    result_df = scan_licenses(
        documents(spark, make_edge_case_records(), "digest", "license_id", "lines")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        result_df
    ) and not uses_python_workers(result_df)
    expected = [(doc_id, None, []) for doc_id, _ in set(make_edge_case_records())]
    assert_same_multiset(result_df.drop("text_digest").collect(), expected)
    assert scan_licenses(documents(spark, [])).collect() == []
