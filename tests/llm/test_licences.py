import random

import pytest

from rooftally.llm.licence_rules import LICENCE_RULES
from rooftally.llm.licences import scan_licences
from rooftally.llm.queries import document_licences
from tests.llm.corpus import get_executed_plan, prose, read_rows, collect_sorted_tuples

# The text is taken from the public licences; the copyright holders are fictitious.
MIT = """Copyright (c) 2020 Example Ltd.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
{}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

BSD_TEMPLATE = """/* Copyright (c) 1999 Example University
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * {}
 *
 * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR
 * IMPLIED WARRANTIES ARE DISCLAIMED. */"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright\n *    notice. "
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
BSD_ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display an acknowledgement. "
BSD_ENDORSEMENT_CLAUSE = "4. Neither the name of the University nor its members may be used to endorse or promote products derived "
BSD_ENDORSEMENT_CLAUSE += "from this software. "

APACHE_HEADER = """# Copyright 2021 Example Inc. All Rights Reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

APACHE_TEXT = """Apache License
Version 2.0, January 2004

TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

"License" shall mean the terms and conditions for use, reproduction,
and distribution as defined by Sections 1 through 9 of this document."""

GNU_TEXT = """GNU {}GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

Copyright (C) 2007 Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed.

"""
GNU_SAMPLE_NOTICE = 'Each file should have at least the "copyright" line.\n\nCopyright (C) <year> <name of author>\n\n'

LICENCE_CASES = {
    MIT.format(""): ["MIT"],
    MIT.format("").replace("\n", "\r\n// "): ["MIT"],
    MIT.format("The Software shall be used for Good, not Evil."): ["JSON"],
    BSD_TEMPLATE.format(BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE): ["BSD-2-Clause"],
    BSD_TEMPLATE.format(
        BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE
    ): ["BSD-3-Clause"],
    BSD_TEMPLATE.format(
        BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ADVERTISING_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
    ): ["BSD-4-Clause"],
    BSD_TEMPLATE.format(BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE): ["All-Rights-Reserved"],
    BSD_TEMPLATE.format(
        BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + "Redistribution for profit is forbidden."
    ): ["All-Rights-Reserved"],
    BSD_TEMPLATE.format(
        BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + "3. Commercial or military use is forbidden."
    ): ["All-Rights-Reserved"],
    BSD_TEMPLATE.format(
        BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + "3. Send the author a postcard."
    ): ["All-Rights-Reserved"],
    BSD_TEMPLATE.format(
        BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE.replace("the University", "A. N. Example Inc.")
    ): ["BSD-3-Clause"],
    MIT.format("Commercial use of the Software is forbidden."): [],
    MIT.format("Redistribution for profit is forbidden."): [],
    MIT.format("Do not train models on it."): [],
    MIT.partition("{}")[0]: [],
    MIT.format("")
    + " Commercial use of the Software is forbidden.": ["MIT WITH restriction"],
    "Released under the MIT License for non-commercial use only.": [
        "MIT WITH restriction"
    ],
    "Licensed under the Apache License 2.0 with the Commons Clause.": [
        "Apache-2.0 WITH restriction"
    ],
    "Licensed under CC BY-NC 4.0. You may not use it for commercial purposes.": [
        "CC-BY-NC-4.0"
    ],
    "Released under the MIT License. Commercial use is welcome. Commercial fishing is forbidden.": [
        "MIT"
    ],
    "This cannot be distributed under the MIT License.": [],
    "This is not currently licensed under the MIT License.": [],
    "It mustn't be copied or distributed under the GPL, nor is it governed by the MIT License.": [],
    "No part of this work may be released under the MIT License.": [],
    "It is not only released under the MIT License.": ["MIT"],
    "SPDX-License-Identifier: MIT AND SSPL-1.0": ["MIT", "SSPL-1.0"],
    "/* SPDX-License-Identifier: SSPL-1.0 OR MIT */": ["SSPL-1.0", "MIT"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception OR GPL-2.0-only": [
        "Apache-2.0 WITH LLVM-exception",
        "GPL-2.0-only",
    ],
    "x = 1  # spdx-license-identifier: (gpl-2.0+ or LicenseRef-Own) and (mit or LGPL-2.1-or-later).\nand more": [
        "GPL-2.0-or-later",
        "LicenseRef-Own",
        "MIT",
        "LGPL-2.1-or-later",
    ],
    "SPDX-License-Identifier: " + "MIT OR " * 20_000 + "Last-1.0": ["MIT", "Last-1.0"],
    APACHE_HEADER: ["Apache-2.0"],
    GPL.format("", "3"): ["GPL-3.0-or-later"],
    GPL.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    GPL.format("Affero ", "3"): ["AGPL-3.0-or-later"],
    "Distributed under GPLv2.": ["GPL-2.0-only"],
    "RELEASED UNDER THE GPL": ["GPL"],
    "int x;\n// SPDX-License-Identifier: MIT OR Apache-2.0\nint isc;": [
        "MIT",
        "Apache-2.0",
    ],
    "SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause": [
        "GPL-2.0-only",
        "BSD-3-Clause",
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 Licence.": [
        "CC-BY-NC-SA-4.0"
    ],
    "Available under CC BY 3.0. The code is released under the MIT licence. Available under CC-BY-3.0!": [
        "CC-BY-3.0",
        "MIT",
    ],
    APACHE_TEXT: ["Apache-2.0"],
    APACHE_TEXT.partition("TERMS")[0]: [],
    GNU_TEXT.format("LESSER "): ["LGPL-3.0"],
    GNU_TEXT.format("") + GNU_SAMPLE_NOTICE + GPL.format("", "3"): ["GPL-3.0"],
    GPL.format("", "3") + "\n\n" + GNU_TEXT.format(""): ["GPL-3.0-or-later", "GPL-3.0"],
    "You can modify it under the terms of version 2 of the GNU General Public License.": [
        "GPL-2.0-only"
    ],
    "You may modify this document under the GNU Free Documentation License, Version 1.3 or later.": [
        "GFDL-1.3-or-later"
    ],
    "The contents of this file are subject to the Mozilla Public License Version 1.1.": [
        "MPL-1.1"
    ],
    '<a rel="license" href="https://creativecommons.org/licenses/by-nc-nd/4.0/">': [
        "CC-BY-NC-ND-4.0"
    ],
    "Licensed under a free licence (creativecommons.org/publicdomain/zero/1.0)": [
        "CC0-1.0"
    ],
    "This file is hereby placed in the public domain.": ["Public-Domain"],
    "Code is released under the MIT License and data is available under CC BY-NC 4.0.": [
        "MIT",
        "CC-BY-NC-4.0",
    ],
    "It is no longer licensed under the GPL but is released under the MIT License.": [
        "MIT"
    ],
    "Copyright 2020 Example Ltd.\nAll rights reserved.\n" * 3000
    + MIT.format(""): ["MIT"],
    "You may combine it with other software that is released under the GPL.": [],
    "It has material that was previously distributed under the GPL.": [],
    "This is not licensed under the MIT License.": [],
    "She studied the MIT License and the GPL under a tree.": [],
    "Published under pressure at MIT.": [],
    "Er kam mit der Bahn.": [],
    f"{prose(1, 100_000)}\nReleased under the MIT License.": ["MIT"],
    "licensed under " + "the " * 50_000 + "-" * 100_000: [],
    "": [],
    None: [],
}

SAMPLE_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}

CLAUSES = {
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies.",
    "json_use": "The Software shall be used for Good, not Evil.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "bsd_source": BSD_SOURCE_CLAUSE,
    "bsd_binary": BSD_BINARY_CLAUSE,
    "bsd_advertising": BSD_ADVERTISING_CLAUSE,
    "bsd_endorsement": BSD_ENDORSEMENT_CLAUSE,
}
SAMPLE_SENTENCES = CLAUSES | {
    "no_warranty": 'It is provided "as is", without warranty.',
    "reserved": "All rights reserved.",
    "grants:ISC": "Released under the ISC licence.",
    "grants:Own-1.0": "SPDX-License-Identifier: Own-1.0",
    "denial": "It cannot be distributed under the GPL.",
    "unknown": "Ask for permission first.",
    "restriction": "Military use is prohibited.",
    "prose": "The weather was fine.",
}


def reference_licence_scan(labels: list[str]) -> tuple[list[str], list[str]]:
    """Return the expected licences and sentence label sequence, using list matching instead of regexes."""
    pairs = zip([None, *labels], labels)
    relabeled = [
        (
            "unknown"
            if previous in CLAUSES and label in ("prose", "restriction")
            else label
        )
        for previous, label in pairs
    ]
    sequence = [label for label in relabeled if label != "prose"]
    tokens = [
        label
        for previous, label in zip([None, *sequence], sequence)
        if not previous == label == "reserved"
    ]
    for licence, rule in LICENCE_RULES:
        for start in range(len(tokens)):
            end = start
            for term in rule.replace("...", "").split():
                label = tokens[end] if end < len(tokens) else ""
                if label == term.rstrip("?") or (
                    term == "grants:*" and label.startswith("grants:")
                ):
                    end += 1
                elif not term.endswith("?"):
                    break
            else:
                tokens[start:end] = [
                    "=" + licence.replace("*", label.removeprefix("grants:"))
                ]
    licences = list(
        dict.fromkeys(token[1:] for token in tokens if token.startswith("="))
    )
    restricted_licences = [
        name + " WITH restriction" * (name != "All-Rights-Reserved")
        for name in licences
    ]
    return restricted_licences if "restriction" in sequence else licences, sequence


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = spark.createDataFrame([(text,) for text in LICENCE_CASES], "text string")
    return {row["text"]: row for row in scan_licences(docs_df).collect()}


@pytest.mark.parametrize("text", LICENCE_CASES, ids=range(len(LICENCE_CASES)))
def test_detects_expected_licences(scanned, text):
    assert scanned[text]["licences"] == LICENCE_CASES[text]


def test_extra_clause_is_labeled_unknown(scanned):
    row = scanned[
        BSD_TEMPLATE.format(
            BSD_SOURCE_CLAUSE
            + BSD_BINARY_CLAUSE
            + "Redistribution for profit is forbidden."
        )
    ]
    assert (
        row["licence_sentences"]
        == "copyright reserved bsd_grant bsd_source bsd_binary unknown no_warranty".split()
    )
    assert row["n_unknown_sentences"] == 1


def test_clause_without_legal_keywords_inside_licence_is_labeled_unknown(scanned):
    row = scanned[MIT.format("Do not train models on it.")]
    assert (
        row["licence_sentences"]
        == "copyright mit_grant mit_notice unknown no_warranty".split()
    )


def test_randomly_mutated_sentence_sequences_match_reference(spark):
    rng, sequences = random.Random(0), []
    rule_sequences = [
        [
            term.rstrip("?")
            for term in rule.split()
            if term.rstrip("?") in SAMPLE_SENTENCES
        ]
        for _, rule in LICENCE_RULES[:6]
    ]
    for _ in range(300):
        labels = [
            label
            for sequence in rng.choices(rule_sequences, k=rng.randint(1, 3))
            for label in sequence
            if rng.random() > 0.05
        ]
        for _ in range(rng.randint(0, 3)):
            labels.insert(
                rng.randint(0, len(labels)), rng.choice(list(SAMPLE_SENTENCES))
            )
        sequences.append(labels)
    docs_df = spark.createDataFrame(
        [
            (i, "\n".join(map(SAMPLE_SENTENCES.get, labels)))
            for i, labels in enumerate(sequences)
        ]
    )
    actual = collect_sorted_tuples(
        scan_licences(docs_df, "_2").select("_1", "licences", "licence_sentences")
    )
    assert actual == [
        (i, *reference_licence_scan(labels)) for i, labels in enumerate(sequences)
    ]


def test_detects_all_corpus_licences_without_false_positives(spark, corpus_dir):
    def find_declared_licences(text):
        normalized = " ".join((text or "").lower().split())
        return {
            licence
            for line, licence in SAMPLE_LINES.items()
            if line.lower() in normalized
        }

    result_df = document_licences(spark, corpus_dir)
    expected = {
        row["doc_id"]: find_declared_licences(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    assert {
        row["doc_id"]: set(row["licences"]) for row in result_df.collect()
    } == expected
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)


def test_handles_custom_rules_duplicate_rows_and_column_name_collisions(spark):
    rows = [("Licence fees are waived. No warranty is given.", "old", 1)] * 2
    docs_df = spark.createDataFrame(rows, "body string, Licences string, row int")
    result_df = scan_licences(
        docs_df,
        "body",
        {"free": "fees are waived", "risk": "^no warranty"},
        [("Own", "free risk")],
    )
    assert result_df.columns == [
        "body",
        "row",
        "licences",
        "licence_sentences",
        "n_unknown_sentences",
    ]
    assert [row[1:] for row in result_df.collect()] == [
        (1, ["Own"], ["free", "risk"], 0)
    ] * 2
