"""Tests for licence detection, using notices embedded in random text."""

import textwrap

import pytest

from tablewright.errors import ConfigError
from tablewright.llm import Template, scan_licenses
from tablewright.llm.license_texts import (
    BSD_CONDITIONS,
    CREATIVE_COMMONS,
    MIT,
    standard_templates,
)
from tests.llm.corpora import DOCS_SCHEMA, random_text, with_conflicting_columns
from tests.support import physical_plan

# Synthetic German-like text. A short template gives almost no compression gain after this prefix.
GERMAN = (
    "Der zu auü einäener. Auungkeit der. Einiever ster tzieber der erber enst einver erpfheit ä "
    "inerachente ie en üheit und ist sch. Chpf dem enau geer ver und enerte eintzber. Die enenpf, "
    "den in. Schverber im berä den erau die engekeit berpf. Der chtzzu und der ereinheitach, und. "
    "Der gelichlich und ener heitßer."
)


def notices(frame, *texts: str | None) -> list:
    return [
        row.notices for row in scan_licenses(frame("text string", *texts)).collect()
    ]


def test_detects_every_template_regardless_of_formatting(frame):
    cases = [
        (
            template.license,
            f"{random_text(70 * n, template)}\n{variant}\n{random_text(90, n)}",
        )
        for template in standard_templates()
        for n, variant in enumerate(
            [
                template.text,
                template.text.upper(),
                textwrap.indent(template.text, " * "),
            ]
        )
    ]
    actual = notices(frame, *(text for _, text in cases))
    assert [[notice.license for notice in row] for row in actual] == [
        [name] for name, _ in cases
    ]


def test_detects_shortest_notices_in_any_context(frame):
    short_notices = ("Released under the MIT License.", "All rights reserved.")
    texts = [
        f"{random_text(n % 70, n)} the {short_notices[n % 2]} {random_text(n % 50, -n)}"
        for n in range(600)
    ]
    assert all(len(matches) == 1 for matches in notices(frame, *texts))


def test_detects_short_notices_with_low_compression_gain(frame):
    cases = [
        (f"CC-{variant}-4.0", f"{GERMAN[offset:]}\nLicensed under CC {variant} 4.0.")
        for variant in CREATIVE_COMMONS
        for offset in range(0, 100, 5)
    ]
    actual = notices(frame, *(text for _, text in cases))
    assert [[notice.license for notice in row] for row in actual] == [
        [name] for name, _ in cases
    ]


def test_distinguishes_adjacent_spdx_tags_with_shared_prefix(frame):
    pairs = [("MIT", "MIT-0"), ("MIT-0", "MIT"), ("GPL-2.0-only", "GPL-2.0")] * 100
    tag = "\nSPDX-License-Identifier: "
    actual = notices(
        frame, *(tag.join([GERMAN[n:], *pair]) for n, pair in enumerate(pairs))
    )
    assert [tuple(notice.license for notice in row) for row in actual] == pairs


def test_reports_minor_differences_and_rejects_material_changes(frame):
    # Altered licence wordings, made up for the test.
    reworded, *rejected = notices(
        frame,
        MIT.replace("any person", "any human"),
        MIT.replace("is hereby granted", "is not hereby granted"),
        MIT[: len(MIT) // 2],
        "Licensed under the Apache License, Version 1.1.",
        "This is not licensed under the MIT License.",
        "A driving licence gives permission to drive.",
    )
    assert [(notice.license, notice.missing, notice.added) for notice in reworded] == [
        ("MIT", ["person"], ["human"])
    ]
    assert rejected == [[]] * 5


def test_distinguishes_bsd_variants_using_all_clauses(frame):
    # The copyright holder and the postcard clause are made up for the test.
    holder = "the Example Institute of Applied Things, Sampletown"
    advertising = (
        "All advertising materials mentioning features or use of this software must display the "
        f"following acknowledgement: This product includes software developed by {holder}."
    )
    endorsement_suffix = (
        "be used to endorse or promote products derived from this software without specific prior "
        "written permission."
    )
    endorsement = f"Neither the name of {holder} nor the names of its contributors may {endorsement_suffix}"
    postcard = (
        "Whoever runs this program must send a postcard to its authors once every year."
    )
    disclaimer = (
        f'THIS SOFTWARE IS PROVIDED BY {holder} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED."
    )
    expected = {
        (): ["BSD-2-Clause"],
        (endorsement,): ["BSD-3-Clause"],
        (f"The name of {holder} may not {endorsement_suffix}",): ["BSD-3-Clause"],
        (advertising, endorsement): ["BSD-4-Clause"],
        (postcard,): [],
        (endorsement, postcard): [],
        (advertising, endorsement, postcard): [],
    }
    cases = [
        (
            names,
            "\n".join(
                [
                    BSD_CONDITIONS,
                    *map(clause_format.format, range(3, 6), clauses),
                    ending,
                ]
            ),
        )
        for clauses, names in expected.items()
        for clause_format in ("{0}. {1}", " * {1}")
        for ending in (disclaimer, "", random_text(80, 1))
    ]
    actual = notices(frame, *(text for _, text in cases))
    assert [[notice.license for notice in row] for row in actual] == [
        names for names, _ in cases
    ]
    assert not any(notice.missing or notice.added for row in actual for notice in row)


def test_detects_full_texts_by_header_and_ignores_mentions(frame):
    actual = notices(
        frame,
        f"   GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n{random_text(900, 1)}",
        f"Mozilla Public License Version 2.0\n=========\n\n1. Definitions\n-----\n{random_text(900, 2)}",
        "A talk about the GNU Lesser General Public License, version 3, and its history.",
    )
    assert [[notice.license for notice in row] for row in actual] == [
        ["LGPL-3.0"],
        ["MPL-2.0"],
        [],
    ]


def test_spdx_tag_matches_full_identifier_not_prefix(frame):
    names = ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "MIT", "MIT-0"] * 40
    texts = (
        f"{random_text(n % 70, n)}\n// SPDX-License-Identifier: {name}\n{random_text(n % 50, -n)}"
        for n, name in enumerate(names)
    )
    assert [notice.license for (notice,) in notices(frame, *texts)] == names


def test_locates_all_notices_in_long_text(frame):
    text = f"😀 {MIT * 30} {random_text(200_000, 1)} Licensed under CC BY-NC 4.0. All rights reserved."
    (matches,) = notices(frame, text)
    assert [notice.license for notice in matches[:30]] == ["MIT"] * 30
    assert [text[notice.start : notice.end] for notice in matches[30:]] == [
        "under CC BY-NC 4.0",
        "All rights reserved",
    ]


def test_handles_null_empty_and_duplicate_rows_without_shuffle(frame):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, (1, None), (None, ""), (2, MIT), (2, MIT))
    )
    scanned = scan_licenses(docs)
    assert [row.licenses for row in scanned.collect()] == [[], [], ["MIT"], ["MIT"]]
    assert "Exchange" not in physical_plan(scanned)
    assert scan_licenses(frame(DOCS_SCHEMA)).collect() == []


def test_custom_templates_require_keywords_and_break_ties_by_order(frame):
    docs = frame("text string", "Shared under the House Licence.")
    duplicate_templates = [
        Template(name, "under the House License") for name in ("first", "second")
    ]
    assert scan_licenses(docs, duplicate_templates).first().licenses == ["first"]
    with pytest.raises(ConfigError):
        scan_licenses(docs, [Template("mute", "do what you like")])
