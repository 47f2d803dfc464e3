from feederlake.llm import jobs
from feederlake.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_extras_pass_through,
    assert_no_python_udfs,
    make_documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
)

# The notices use the published licence texts; the copyright holders are fictional.
BSD_2 = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
NO_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of it.\n"
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all.\n"
)
WARRANTY_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
)
GNU_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
"""

CASES = {
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + NO_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], None),
    MIT_GRANT + "Except on Sundays. " + MIT_NOTICE: ([], None),
    GNU_HEADER.format("", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GNU_HEADER.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "weak_copyleft"),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under GPLv2": (["GPL-2.0-only"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["Apache-2.0", "MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "ka lo\nReleased under the MIT Licence.\nmi nu": (["MIT"], "permissive"),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Licensed under CC BY-NC-SA": (["LicenseRef-CC-BY-NC-SA"], "non_commercial"),
    "Available under the Creative Commons Attribution-ShareAlike License 3.0.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Text is available under CC BY-ND 4.0. Code is released under CC0.": (
        ["CC-BY-ND-4.0", "CC0-1.0"],
        "no_derivatives",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    random_text("long", 50_000)
    + ". All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "reserved"),
    "The MIT License is short, unlike the GPL.": ([], None),
    "The book was published by MIT.": ([], None),
    "This is not licensed under the MIT License.": ([], None),
    "It was released under the summit license.": ([], None),
}


def test_detects_licenses_by_sentence_order(spark):
    rows = [*enumerate(CASES), *edge_case_rows()]
    result_df = scan_licenses(
        make_documents(spark, rows).selectExpr("*", "1 AS licenses")
    )
    assert_no_python_udfs([get_executed_plan(result_df)])
    results = result_df.collect()
    assert_extras_pass_through(results)
    assert len(results) == len(rows)
    for row in results:
        assert (row.licenses, row.license_terms) == CASES.get(
            row.text, ([], None)
        ), row.text[:300]
    sentences = {row.text: row.license_sentences for row in results}
    assert sentences[MIT_NOTICE + MIT_GRANT] == ["MIT_NOTICE", "MIT_GRANT"]
    assert sentences[None] == []


def test_job_detects_sample_licenses_without_false_positives(spark, sample_dir):
    notices = {
        "under the GNU General Public License, version 3.": "GPL-3.0-only",
        "under the MIT License.": "MIT",
        "under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "under the Apache License, Version 2.0.": "Apache-2.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    licenses_by_doc = {
        row.doc_id: row.licenses
        for row in jobs.license_scan(spark, sample_dir).collect()
    }
    assert any(licenses_by_doc.values())
    for row in jobs.read_table(spark, sample_dir, "documents").collect():
        assert set(licenses_by_doc[row.doc_id]) == {
            notices[phrase] for phrase in notices if phrase in row.text
        }


def test_keyword_prefilter_does_not_change_results(spark):
    notices = {
        "This work is covered by CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Use is governed by Apache 2.0.": ["Apache-2.0"],
        "Subject to the terms of MPL 2.0.": ["MPL-2.0"],
        BSD_2
        + NO_ENDORSEMENT_CLAUSE.replace("permission", "consent"): ["BSD-3-Clause"],
    }
    docs = make_documents(spark, enumerate([*notices, *CASES]))
    results = sorted(scan_licenses(docs).collect())
    # An empty keyword matches every sentence, which disables the prefilter.
    assert results == sorted(scan_licenses(docs, cues=[""]).collect())
    assert {row.text: row.licenses for row in results[: len(notices)]} == notices
