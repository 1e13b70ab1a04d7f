"""Tests for license detection on complete, edited and reordered notices and name-only mentions."""

import pytest

from serieslake.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from serieslake.llm.licenses import scan_licenses
from tests.llm.samples import documents, generate_text
from tests.rows import collect_sorted_tuples

MIT_GRANT = LICENSE_TEMPLATES[0].text


def detect_license_labels(spark, texts, **options) -> list[set[str]]:
    result = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [
        set(labels)
        for _, labels in collect_sorted_tuples(result, "doc_id", "notices.label")
    ]


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(n, n)}\n/* {t.text.upper()} */\n{generate_text(n, 9)}"
        for n, t in enumerate(LICENSE_TEMPLATES)
    ]
    assert detect_license_labels(spark, texts) == [
        {template.label} for template in LICENSE_TEMPLATES
    ]


def test_tolerates_edits_but_requires_word_order_and_key_phrases(spark):
    cases = {
        MIT_GRANT.replace("this software", "the Example 2 toolkit").replace(
            "merge, ", ""
        ): {"mit"},
        MIT_GRANT.replace("hereby granted", "hereby refused"): set(),
        "Permission is hereby granted without restriction: "
        + " ".join(MIT_GRANT.split()[::-1]): set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "This work is licensed under the GNU Lesser General Public License": {"lgpl"},
    }
    assert detect_license_labels(spark, cases) == list(cases.values())


def test_downweights_words_with_high_document_frequency(spark):
    template = LicenseTemplate("own", "you may use the zorblat licence", ("licence",))
    texts = {0: "one can have a zorblat licence", 1: "you may use the other licence"}
    texts |= {n: "you may use the" for n in range(2, 200)}
    result = scan_licenses(documents(spark, texts), [template], min_score=0.1)
    (_, [rare_score]), (_, [common_score]) = collect_sorted_tuples(
        result.filter("doc_id < 2"), "doc_id", "notices.score"
    )
    assert rare_score == pytest.approx(
        0.729, abs=0.001
    ) and common_score == pytest.approx(0.622, abs=0.001)


def test_reports_word_offsets_and_handles_edge_cases(spark):
    rows = [
        (None, "éMIT license"),
        (1, "MIT-License; the General  Public\nLicense. mit"),
        (2, "license"),
        (3, None),
        (3, ""),
        (4, f"{generate_text(4, 200_000)} Licensed under the MIT License"),
    ]
    assert collect_sorted_tuples(scan_licenses(documents(spark, rows).coalesce(1))) == [
        (None, 2, [], []),
        (1, 7, [(0, "mit"), (3, "gpl")], []),
        (2, 1, [], []),
        (3, 0, [], []),
        (3, 0, [], []),
        (4, 200_005, [(200_003, "mit")], [(200_000, 200_004, "mit", 1.0)]),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
