"""License scanner tests. The modified licenses and their restrictions are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest

from fridayrank.llm.jobs import license_report, read_table
from fridayrank.llm.licenses import LicenseScanner, scan_licenses
from fridayrank.llm.licenses.scan import UNKNOWN_LICENSE
from fridayrank.llm.licenses.templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fridayrank.llm.licenses.wording import Wording
from tests.compare import values
from tests.llm.made_up import DOCS_SCHEMA, generate_text

FULL_LICENSE_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner().scan


def summarize_findings(findings):
    return [(finding["license"], finding["confirmed"]) for finding in findings]


def test_identifies_every_template_in_surrounding_text(scan):
    rng = Random(0)
    for name, template_text in TEMPLATES * 6:
        prefix, suffix = (generate_text(rng, rng.choice([0, 3, 200])) for _ in range(2))
        assert summarize_findings(scan(f"{prefix} {template_text} {suffix}")) == [
            (name, True)
        ], template_text


def test_tolerates_case_comment_markers_and_list_numbers(scan):
    numbered = FULL_LICENSE_TEXTS["BSD-3-Clause"].replace("Neither", "3. Neither")
    text = (
        "intro\n"
        + "\n".join(f" * {line.upper()}" for line in numbered.splitlines())
        + "\nend"
    )
    (finding,) = scan(text)
    assert (finding["license"], finding["confirmed"]) == ("BSD-3-Clause", True)
    assert finding["differences"] == [("", "3")]
    notice = text[finding["start"] : finding["end"]]
    assert notice.startswith("REDISTRIBUTION AND") and notice.endswith("SUCH DAMAGE")


@pytest.mark.parametrize(
    ("name", "old", "new", "difference", "confirmed"),
    [
        ("MIT", "is hereby granted", "is hereby not granted", ("", "not"), False),
        ("MIT", "any person", "any individual", ("person", "individual"), True),
        ("Apache-2.0", "2.0", "1.1", ("2.0", "1.1"), False),
    ],
)
def test_text_differences_determine_confirmation(
    scan, name, old, new, difference, confirmed
):
    (finding,) = scan(FULL_LICENSE_TEXTS[name].replace(old, new, 1))
    assert summarize_findings([finding]) == [(name, confirmed)]
    assert finding["differences"] == [difference]


@pytest.mark.parametrize("disclaimer", [True, False])
@pytest.mark.parametrize(
    ("name", "old", "new"),
    [
        ("MIT", "hereby granted", "hereby denied"),
        ("MIT", "free of charge", "for a fee"),
        ("MIT", "sublicense, and/or sell", ""),
        (
            "MIT",
            "portions of the Software.",
            "portions of the Software. No use on Sundays.",
        ),
        ("BSD-3-Clause", "are permitted", "are prohibited"),
        ("BSD-3-Clause", "prior written permission", "payment of a fee"),
    ],
)
def test_modified_license_is_unconfirmed_and_not_matched_to_shorter_template(
    scan, name, old, new, disclaimer
):
    text = (
        FULL_LICENSE_TEXTS[name]
        if disclaimer
        else FULL_LICENSE_TEXTS[name].partition("\nTH")[0]
    )
    assert summarize_findings(scan(text)) == [(name, True)]
    assert summarize_findings(scan(text.replace(old, new))) == [(name, False)]


def test_detects_restriction_inserted_at_any_position(scan):
    words = FULL_LICENSE_TEXTS["MIT"].split()
    restriction = "Commercial use is prohibited."
    for position in range(len(words) + 1):
        (finding,) = scan(" ".join([*words[:position], restriction, *words[position:]]))
        assert (
            summarize_findings([finding]) == [("MIT", False)] and finding["differences"]
        )


def test_allows_custom_copyright_holder_and_project_names(scan):
    bsd = FULL_LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Inc."
    )
    gpl = FULL_LICENSE_TEXTS["GPL-2.0-or-later"].replace("This program", "Examplator")
    assert summarize_findings(scan(bsd + gpl)) == [
        ("BSD-3-Clause", True),
        ("GPL-2.0-or-later", True),
    ]


@pytest.mark.parametrize(
    ("text", "confirmed", "unconfirmed"),
    [
        ("This work is not licensed under the MIT License.", [], ["MIT"]),
        ("It is not bad. Licensed under the MIT License. Do not panic.", ["MIT"], []),
        ("Licensed under the MIT License, except for the images.", [], ["MIT"]),
        ("Licensed under the terms of the MIT License.", ["MIT"], []),
        ("Licensed under the Example License.", [], [UNKNOWN_LICENSE]),
        ("It was published under the name of a friend.", [], []),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"], []),
        ("SPDX-License-Identifier: MIT-Example", [], ["MIT"]),
        (
            "SPDX-License-Identifier: (MIT OR Apache-2.0)\nA OR B",
            ["MIT", "Apache-2.0"],
            [],
        ),
        (
            "SPDX-License-Identifier: GPL-2.0+ AND Example",
            ["GPL-2.0-or-later"],
            [UNKNOWN_LICENSE],
        ),
        ("SPDX-License-Identifier: Apache-2.0 WITH Example", [], ["Apache-2.0"]),
        (
            "Licensed under the GNU General Public License, version 3 or any later version.",
            ["GPL-3.0-or-later"],
            [],
        ),
        ("Licensed under the GNU GPLv3.0 only.", ["GPL-3.0-only"], []),
        ("Licensed under the GPL, version 2 or 3.", [], ["GPL-2.0-only"]),
        (
            "All rights reserved. No part may be used or sold.",
            [ALL_RIGHTS_RESERVED],
            [],
        ),
    ],
)
def test_evaluates_one_line_notices_in_context(scan, text, confirmed, unconfirmed):
    assert summarize_findings(scan(text)) == [
        (name, name in confirmed) for name in confirmed + unconfirmed
    ]


@pytest.mark.parametrize("factor", [0, -1])
def test_ranks_confirmed_matches_by_savings_score(scan, monkeypatch, factor):
    texts = [
        FULL_LICENSE_TEXTS["BSD-3-Clause"],
        FULL_LICENSE_TEXTS["ISC"],
        "SPDX-License-Identifier: MIT-0",
    ]
    assert [scan(text)[0]["license"] for text in texts] == [
        "BSD-3-Clause",
        "ISC",
        "MIT-0",
    ]
    original_savings = LicenseScanner._savings
    monkeypatch.setattr(
        LicenseScanner,
        "_savings",
        lambda *args: [factor * n for n in original_savings(*args)],
    )
    assert [scan(text)[0]["license"] for text in texts] == [
        "BSD-2-Clause",
        "0BSD",
        "MIT",
    ]


@pytest.mark.parametrize("names", ["AB", "BA"])
def test_breaks_ties_by_template_order(names):
    scanner = LicenseScanner([(name, "Some rights are reserved") for name in names])
    assert summarize_findings(scanner.scan("Some rights are reserved.")) == [
        (names[0], True)
    ]


def min_edit_distance(template_words, words):
    row = [0] * (len(words) + 1)
    for row_index, expected in enumerate(template_words, 1):
        prev_row, row = row, [row_index]
        for word, diagonal, upper in zip(words, prev_row, prev_row[1:], strict=False):
            row.append(min(diagonal + (word != expected), upper + 1, row[-1] + 1))
    return min(row)


def test_ranking_matches_brute_force_alignment(scan):
    rng = Random(3)
    templates = [(name, Wording.of(text).words) for name, text in TEMPLATES]
    for _, source_words in rng.sample(templates, 70):
        words = list(source_words)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(1, len(words) - 1)
            words[position : position + rng.randrange(2)] = [generate_text(rng, 1)]
        words = [*generate_text(rng, 8).split(), *words, *generate_text(rng, 8).split()]
        candidates = [
            (len(template_words) - 2 * edits, name, edits)
            for name, template_words in templates
            if (edits := min_edit_distance(template_words, words))
            <= len(template_words) // 4
        ]
        best_matches = {
            (name, edits)
            for score, name, edits in candidates
            if score == max(candidates)[0]
        }
        findings = scan(" ".join(words))
        if findings and findings[0]["license"] != UNKNOWN_LICENSE:
            (finding,) = findings
            edits = sum(
                max(len(side.split()) for side in pair)
                for pair in finding["differences"]
            )
            assert (finding["license"], edits) in best_matches and finding[
                "confirmed"
            ] == (edits == 0)
        else:
            assert all(edits for _, edits in best_matches)


def test_finds_all_notices_in_long_text(scan):
    line = "All rights reserved. Released under the MIT licence. Licensed under CC BY-NC 4.0.\n"
    text = line * 40 + generate_text(Random(1), 100_000) + FULL_LICENSE_TEXTS["ISC"]
    expected = [ALL_RIGHTS_RESERVED, "MIT", "CC-BY-NC-4.0"] * 40 + ["ISC"]
    assert summarize_findings(scan(text)) == [(name, True) for name in expected]


@pytest.mark.parametrize("nearby", ["", "copyright"])
@pytest.mark.parametrize(
    ("notice", "finding"),
    [
        ("All rights reserved.", (ALL_RIGHTS_RESERVED, True)),
        ("Released under the MIT License.", ("MIT", True)),
        ("Released under an MIT License.", ("MIT", False)),
    ],
)
def test_finds_short_notice_embedded_in_prose(scan, data_dir, notice, finding, nearby):
    docs = pq.read_table(
        data_dir / "sf0.1/documents.parquet", filters=[("doc_id", "<", 700)]
    )
    for text in docs["text"].to_pylist():
        words = text.split()
        parts = [
            *words[:10],
            nearby,
            *words[10:50],
            notice,
            *words[50:90],
            nearby,
            *words[90:150],
        ]
        assert finding in summarize_findings(scan(" ".join(parts)))


def test_truncated_notice_does_not_mask_next_notice(scan):
    text = "Licensed under the Mozilla Public License. All rights reserved."
    assert summarize_findings(scan(text)) == [
        ("MPL-2.0", False),
        (ALL_RIGHTS_RESERVED, True),
    ]


def test_finds_released_under_and_available_under_notices(frame):
    docs = frame(
        [(0, "Released under CC0 1.0."), (1, "Available under CC BY 4.0.")], DOCS_SCHEMA
    )
    assert values(scan_licenses(docs), "licenses", "doc_id") == [
        ["CC0-1.0"],
        ["CC-BY-4.0"],
    ]


def test_ignores_incidental_license_keywords(scan):
    assert (
        scan("She reserved a seat, with permission, for her pilot's license exam.")
        == []
    )


def test_handles_custom_templates_edge_case_texts_and_column_collisions(frame):
    texts = [
        None,
        "",
        "plain",
        "Use permitted on Tuesdays.",
        "use, permitted on TUESDAYS " * 2,
    ]
    docs = frame(
        [(n, text, 1) for n, text in enumerate(texts)], f"{DOCS_SCHEMA}, licenses int"
    )
    result = scan_licenses(
        docs, [("Own", "Use permitted on Tuesdays")], cues=["permit"]
    )
    assert values(result, "licenses", "doc_id") == [[], [], [], ["Own"], ["Own"]]
    assert [len(findings) for findings in values(result, "findings", "doc_id")] == [
        0,
        0,
        0,
        1,
        2,
    ]


def test_rejects_template_without_cue_keyword():
    with pytest.raises(ValueError, match="cues"):
        LicenseScanner([("Own", "Do as you please")])


def test_report_lists_every_license_in_sample_data(spark, sample_dir):
    license_by_phrase = {
        "apache license": "Apache-2.0",
        "cc by-nc": "CC-BY-NC-4.0",
        "general public license": "GPL-3.0-only",
        "all rights reserved": ALL_RIGHTS_RESERVED,
        "mit license": "MIT",
    }
    docs = read_table(spark, sample_dir, "documents")
    rows = docs.join(license_report(spark, sample_dir), "doc_id").collect()
    assert {name for row in rows for name in row.licenses} == set(
        license_by_phrase.values()
    )
    for row in rows:
        assert row.licenses == [
            name
            for phrase, name in license_by_phrase.items()
            if phrase in row.text.lower()
        ]
