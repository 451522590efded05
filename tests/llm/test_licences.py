import random
from dataclasses import replace

import regex

from nextclick.llm.licence_rules import CATEGORIES, STANDARD_RULES
from nextclick.llm.licences import scan_licences
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

# The copyright holders in these notices are fictional.
BSD_HEADER = """ * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without permission.
"""
DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
NONSTANDARD_CLAUSE = " * 3. Redistribution to competitors is forbidden.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it without restriction.
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of
the License, or (at your option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Apache Licence, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under Creative Commons Attribution-ShareAlike.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("License: CC-BY-3.0", ["CC-BY-3.0"], "permissive"),
    (
        "It is licensed under the GNU General Public License, version 2.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1+\nint x;",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Dual licensed under MIT or GPLv3.", ["GPL-3.0-only", "MIT"], "copyleft"),
    (
        "This text is released into the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("© 2021 Example. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (GPL, ["GPL-3.0-or-later"], "copyleft"),
    (MIT + "\n\n" + MIT, ["MIT"], "permissive"),
    (BSD_HEADER + DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (BSD_HEADER + ENDORSEMENT_CLAUSE + DISCLAIMER, ["BSD-3-Clause"], "permissive"),
    (
        BSD_HEADER + NONSTANDARD_CLAUSE + DISCLAIMER,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("\n\n".join(reversed(MIT.split("#\n"))), [], "unknown"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("The MIT License is popular.", [], "unknown"),
    (
        f"{generate_text(1, 30_000)}.\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (generate_text(2, 50), [], "none"),
]

GPL_HEADER = """
 Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
GPL_COMBINATION_CLAUSE = """You have permission to link or combine any covered work with a work licensed
under version 3 of the GNU Affero General Public License into a single combined work."""
ALL_RIGHTS_RESERVED_RESULT = ["All-Rights-Reserved"], "proprietary"

# These notices are synthetic test data.
CASES += [
    ("This work may not be distributed under the MIT License.", [], "unknown"),
    ("This code cannot be released under the Apache License 2.0.", [], "unknown"),
    ("It hasn't been placed in the public domain.", [], "unknown"),
    (
        "No part of this book is released under CC BY 4.0. All rights reserved.",
        *ALL_RIGHTS_RESERVED_RESULT,
    ),
    (
        "© 2024 Acme. All rights reserved. The cover photo is in the public domain.",
        *ALL_RIGHTS_RESERVED_RESULT,
    ),
    (
        "Licensed under MIT. The index is not available under the MIT License.",
        ["MIT"],
        "unknown",
    ),
    ("Icons are licensed under CC BY 4.0.", [], "unknown"),
    ("Licensed under MIT. Parts are covered by the GPL.", ["GPL", "MIT"], "copyleft"),
    (
        "This file is part of Example, which is licensed under MIT.",
        ["MIT"],
        "permissive",
    ),
    ("SPDX-License-Identifier: MIT AND SSPL-1.0", ["MIT"], "unknown"),
    (
        "SPDX-License-Identifier: (MIT OR Zlib WITH LLVM-exception)",
        ["MIT", "Zlib"],
        "permissive",
    ),
    (
        f"GNU GENERAL PUBLIC LICENSE{GPL_HEADER}{GPL_COMBINATION_CLAUSE}",
        ["GPL-3.0"],
        "copyleft",
    ),
    (f"GNU LESSER GENERAL PUBLIC LICENSE{GPL_HEADER}", ["LGPL-3.0"], "copyleft"),
    (
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nAll Rights Reserved.",
        ["MPL-1.1"],
        "copyleft",
    ),
]


def reference_licence_scan(text, ruleset=STANDARD_RULES):
    """Return a text's licences and category by matching every sentence against every pattern."""
    sentence_ids, prepared_text = [], regex.sub(
        r"(spdx-license-identifier:.*)", r"\n\n\1\n\n", (text or "").lower()
    )
    for raw_sentence in regex.split(
        r"[.!?](?<!\b(?:v|ver|inc|ltd|co|e\.g)\.)[\"')]*\s|\n[\W_]*\n", prepared_text
    ):
        normalized = raw_sentence.replace("licenc", "licens").replace(
            "©", " copyright "
        )
        normalized = regex.sub(r"(?<=\d)\+", " or later ", normalized)
        sentence = " ".join(
            regex.findall(r"(?:[\p{L}\p{N}]|(?<=\d)\.(?=\d))+", normalized)
        )
        override_ids, matched_ids = (
            [
                name
                for name, pattern in patterns.items()
                if regex.search(pattern, sentence)
            ]
            for patterns in (ruleset.overrides, ruleset.sentences)
        )
        sentence_ids += (
            override_ids[:1]
            or matched_ids
            or ["unknown"]
            * any(keyword in raw_sentence for keyword in ruleset.keywords)
        )
    matched_rules = []
    for rule in ruleset.rules:
        for span in (
            slice(start, start + len(rule.sentences))
            for start in range(len(sentence_ids))
        ):
            if tuple(sentence_ids[span]) == rule.sentences:
                sentence_ids[span] = [None] * len(rule.sentences)
                matched_rules.append(rule)
    if any(rule.licence and not rule.fallback for rule in matched_rules):
        matched_rules = [rule for rule in matched_rules if not rule.fallback]
    categories = [rule.category for rule in matched_rules] or ["unknown"] * bool(
        sentence_ids
    )
    licences = sorted({rule.licence for rule in matched_rules} - {None})
    return licences, max(categories, key=CATEGORIES.index, default="none")


def test_scan_matches_reference_on_random_notice_combinations(spark):
    rng = random.Random(1)
    notices = [case[0] for case in CASES if len(case[0]) < 1000]
    separators = [" ", "\n", "\n\n"]
    texts = [
        rng.choice(separators).join(rng.sample(notices, i % 4)) for i in range(300)
    ]
    rows = scan_licences(
        create_documents_df(spark, make_document_rows(texts))
    ).collect()
    assert [(row.licences, row.category) for row in rows] == [
        reference_licence_scan(row.text) for row in rows
    ]


def test_detects_expected_licences_and_categories(spark):
    scanned_df = scan_licences(
        create_documents_df(spark, make_document_rows(case[0] for case in CASES))
    ).sort("doc_id")
    rows = scanned_df.collect()
    assert [(row.licences, row.category) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[15].unknown_sentences == ["redistribution to competitors is forbidden"]


def test_detects_notices_without_keywords(spark):
    # These notices are synthetic test data.
    cases = {
        "This code is available under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "Published under the MPL 2.0.": (["MPL-2.0"], "copyleft"),
        "Provided under BSD-3-Clause.": (["BSD-3-Clause"], "permissive"),
        "CC_BY_SA 4.0": (["CC-BY-SA-4.0"], "copyleft"),
        "Licensed under GPLv2. Needs Python 3 or later.": (
            ["GPL-2.0-only"],
            "copyleft",
        ),
        "Parking is available under the bridge.": ([], "none"),
    }
    rows = scan_licences(
        create_documents_df(spark, make_document_rows(cases))
    ).collect()
    assert {row.text: (row.licences, row.category) for row in rows} == cases


def test_prefilter_keeps_all_matching_sentences(spark):
    # These notices are synthetic test data.
    verbs = ["published", "available", "provided", "offered", "shared", "modify it"]
    grants = [f"{verb} under" for verb in verbs] + [
        "governed by",
        "covered by",
        "subject to",
    ]
    licence_names = (
        "MIT,Apache 2,new BSD,2 clause BSD,ISC,zlib,BSL 1,MPL 2,EPL 2,CC BY ND".split(
            ","
        )
    )
    texts = [f"{grant} the {name}" for grant in grants for name in licence_names]
    texts += [
        "provided as is",
        "on an as is basis",
        "You may obtain a copy of the terms",
    ]
    texts += [
        "be used to endorse or promote products derived from this software",
        "CC BY 4.0",
    ]
    documents_df = create_documents_df(
        spark,
        make_document_rows(text.replace(" ", sep) for text in texts for sep in " _\n"),
    )
    with_prefilter, without_prefilter = (
        dict(
            scan_licences(documents_df, ruleset)
            .select("doc_id", "sentence_ids")
            .collect()
        )
        for ruleset in (STANDARD_RULES, replace(STANDARD_RULES, keywords=("",)))
    )
    assert (
        with_prefilter == without_prefilter
        and ["unknown"] not in without_prefilter.values()
    )


def test_edge_case_rows_have_no_licence_and_preserve_columns(spark):
    rows = scan_licences(
        create_documents_df(spark, make_edge_case_rows()).withColumnRenamed(
            "key", "category"
        )
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        (row.licences, row.category, row["row"]) == ([], "none", "mine") for row in rows
    )
    assert scan_licences(create_documents_df(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    scan_licences(create_documents_df(spark, make_document_rows(["text"]))).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_rules_reference_only_defined_sentence_ids():
    referenced_ids = {name for rule in STANDARD_RULES.rules for name in rule.sentences}
    assert referenced_ids <= set(STANDARD_RULES.sentences | STANDARD_RULES.overrides)
