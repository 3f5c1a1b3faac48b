from modelkeel.llm.license_catalog import CATEGORIES, COMMON_LICENSES
from modelkeel.llm.licenses import scan_licenses
from tests.llm.corpus import df_from_texts, generate_prose

# Synthetic notices based on the wording of public licenses.
BSD_START = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NO_ENDORSEMENT = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies.\n"
DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under
the terms of the GNU {}General Public License as published by the Free Software
Foundation; either version {} of the License, or (at your option) any later version."""
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

NOTICE_CASES = {
    BSD_START + NO_ENDORSEMENT + DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_START + DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE + DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    GPL_HEADER.format("", 2): (["GPL-2.0"], "copyleft"),
    GPL_HEADER.format("Lesser ", 2.1): (["LGPL-2.1"], "weak-copyleft"),
    GPL_HEADER.format("Affero ", 3): (["AGPL-3.0"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "LICENCED UNDER THE APACHE LICENCE,\n   VERSION 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0 OR MIT": (["GPL-2.0", "MIT"], "copyleft"),
    "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non-commercial"),
    "Shared under Creative Commons Attribution-NonCommercial-ShareAlike 3.0.": (
        ["CC-BY-NC-SA-3.0"],
        "non-commercial",
    ),
    "Licensed under version 3 of the GNU Affero General Public License.": (
        ["AGPL-3.0"],
        "copyleft",
    ),
    "Photo by A. Person (https://creativecommons.org/licenses/by-sa/2.5/deed.en)": (
        ["CC-BY-SA-2.5"],
        "copyleft",
    ),
    "See http://creativecommons.org/licenses/by-nc-nd/4.0/ for terms.": (
        ["CC-BY-NC-ND-4.0"],
        "non-commercial",
    ),
    "Licensed under CC BY 2.0, https://creativecommons.org/licenses/by/2.0": (
        ["CC-BY-2.0"],
        "permissive",
    ),
    "https://creativecommons.org/publicdomain/zero/1.0/": (
        ["CC0-1.0"],
        "public-domain",
    ),
    "Choose one at https://creativecommons.org/licenses/ today.": ([], "unknown"),
    "menu without an end\nReleased under the MIT License.": (["MIT"], "permissive"),
    "Released under the MIT License.\nAll rights reserved.": (
        ["MIT", ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    f"{generate_prose(100_000, 1)}\nAll rights reserved.": (
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    "This work is dedicated to the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    "This code is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Example Licence.": ([], "unknown"),
    "They studied at MIT under a grant.": ([], "none"),
    "\n" * 50_000 + "-" * 50_000: ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_licenses_from_notices(spark):
    rows = scan_licenses(df_from_texts(spark, NOTICE_CASES)).drop("text").collect()
    assert [(row.licenses, row.category) for row in sorted(rows)] == list(
        NOTICE_CASES.values()
    )


def test_lists_known_sentences_and_counts_unrecognized(spark):
    row = scan_licenses(
        df_from_texts(
            spark, [f"{MIT_GRANT} Ask us for a site licence. {MIT_NOTICE} {DISCLAIMER}"]
        )
    ).first()
    assert (row.sentence_ids, row.n_unrecognized) == (
        ["free-of-charge", "include-notice", "as-is"],
        1,
    )


def test_rules_use_only_known_sentences_and_categories():
    assert all(
        set(rule.sentences) <= COMMON_LICENSES.sentences.keys()
        for rule in COMMON_LICENSES.rules
    )
    assert {rule.category for rule in COMMON_LICENSES.rules} == set(CATEGORIES)


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    scan_licenses(df_from_texts(spark, ["text"])).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
