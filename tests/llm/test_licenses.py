"""Test license matches against brute-force containment for every document and template."""

import re

import pytest

from dockledger.llm import queries
from dockledger.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from dockledger.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows, values

LICENSE_TEXTS = {template.name: template.text for template in LICENSE_TEMPLATES}


def _get_shingles(text):
    terms = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(terms, terms[1:], terms[2:]))


def _match_licenses_brute_force(rows):
    for doc_id, text in rows:
        doc_shingles = _get_shingles(text)
        for template in LICENSE_TEMPLATES:
            template_shingles = set(_get_shingles(template.text))
            if (
                containment := len(template_shingles.intersection(doc_shingles))
                / len(template_shingles)
            ) >= 0.8:
                yield {
                    "doc_id": doc_id,
                    "template": template.name,
                    "containment": containment,
                }


def test_every_template_matches_at_every_alignment(spark):
    license_rows = [
        (
            100 * index + offset,
            f"{generate_text(offset, offset)}\n{notice.upper()} {generate_text(1, offset % 2 * 9)}",
        )
        for index, notice in enumerate(LICENSE_TEXTS.values())
        for offset in range(6)
    ]

    matches = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, license_rows + make_edge_case_rows())
        )
    ).toArrow()

    assert_rows_equal(
        matches.select(["doc_id", "template", "containment"]),
        _match_licenses_brute_force(license_rows),
    )
    match_positions = set(values(matches, "doc_id", "template", "first_term"))
    assert match_positions >= {
        (doc_id, LICENSE_TEMPLATES[doc_id // 100].name, doc_id % 100)
        for doc_id, _ in license_rows
    }


def test_matching_tolerates_one_substituted_word_but_not_several(spark):
    terms = LICENSE_TEXTS["mit_grant"].split()

    def make_edited_text(*positions):
        notice = " ".join(
            "other" if i in positions else term for i, term in enumerate(terms)
        )
        return f"{generate_text(1, 50)} {notice} {generate_text(2, 50)}"

    rows = [(i, make_edited_text(i)) for i in range(len(terms))] + [
        (-1, make_edited_text(5, 15, 25))
    ]

    matches = (
        scan_licenses(create_documents_df(spark, rows))
        .select("doc_id", "template", "containment")
        .toArrow()
    )

    assert_rows_equal(matches, _match_licenses_brute_force(rows))
    assert matches.num_rows == len(terms)


def test_reports_first_match_in_long_text_and_ignores_split_notice(spark):
    notice = LICENSE_TEXTS["bsd_grant"]
    long_text = generate_text(3, 50_000)
    terms = notice.split()
    rows = [
        (1, f"{long_text} {notice} {long_text} {notice}"),
        (2, " ".join([*terms[:12], generate_text(4, 200), *terms[10:]])),
        *[(None, "All rights\nreserved " * 500)] * 2,
    ]

    assert values(
        scan_licenses(create_documents_df(spark, rows)),
        "doc_id",
        "license",
        "first_term",
    ) == [
        (None, "All-Rights-Reserved", 0),
        (1, "BSD-family", 50_000),
    ]


@pytest.mark.parametrize("piece", range(1, 6))
def test_lsh_banding_meets_target_collision_probability(piece):
    scan_settings = ScanSettings()
    rows_per_band, bands = scan_settings.banding(piece)

    assert rows_per_band * bands <= scan_settings.max_hashes
    assert (
        1 - (1 - scan_settings.least_similarity(piece) ** rows_per_band) ** bands
        >= scan_settings.collision_probability
    )


def test_rejects_invalid_settings_and_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    with pytest.raises(ValueError, match="shorter"):
        scan_licenses(empty_df, [LicenseTemplate("short", "X", "two words")])
    with pytest.raises(ValueError, match="hashes"):
        scan_licenses(empty_df, settings=ScanSettings(max_hashes=8))
    assert scan_licenses(empty_df).collect() == []


def test_sample_documents_are_scanned_without_python_udfs(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]

    matches_df = queries.license_matches(spark, medium_dir)

    assert_rows_equal(
        matches_df.select("doc_id", "template", "containment"),
        _match_licenses_brute_force(rows),
    )
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop", get_physical_plan(matches_df)
    )
