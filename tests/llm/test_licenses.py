import random

import pytest

from fundnav.llm.jobs import license_findings
from fundnav.llm.license_templates import TEMPLATES, LicenseTemplate
from fundnav.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_table,
    split_words,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_scan(text: str | None) -> tuple:
    words = split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    label_by_start = {
        start: label
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    labels = ",".join(sorted(set(label_by_start.values())))
    return (
        len(words),
        len(label_by_start),
        min(label_by_start, default=None),
        max(label_by_start, default=None),
        labels,
    )


def collect_license_matches(spark, texts, **options) -> list:
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_license_mentions_match_brute_force(spark, medium_dir, tmp_path):
    rng = random.Random(3)
    fragments = [
        *" ".join(LICENSE_PHRASES).split(),
        *LICENSE_PHRASES,
        "CC_BY",
        "Reserved.",
        "reservedé",
        "-",
        "\n",
        "x1",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved",
        "cc by " * 5_000,
        random_text(rng, 200_000) + " All Rights Reserved",
    ]
    texts += [row["text"] for row in read_sample_table(medium_dir, "documents")]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = sorted(license_findings(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in findings] == [brute_force_scan(text) for text in texts]
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        for row in findings
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in findings)


def test_every_template_fully_matches_its_own_text(spark):
    matches_per_doc = collect_license_matches(
        spark, [f"Some words first. {template.text}" for template in TEMPLATES]
    )
    for template, matches in zip(TEMPLATES, matches_per_doc):
        assert (template.name, template.label, 1.0) in [match[1:] for match in matches]


def test_fuzzy_match_requires_intact_key_phrases(spark):
    # A fictional license.
    notice = "{You may copy} these pages for teaching and study, but {never for profit}, says the author."
    texts = [
        notice.replace("teaching", "any sort of lesson"),
        notice.replace("never", "also"),
        notice.replace("study", "study " * 20),
        "You may copy it never for profit",
        "never for profit "
        + "and " * 9
        + "you may copy these pages for teaching and study but says the author",
    ]
    [[fuzzy_match], *other_matches] = collect_license_matches(
        spark, texts, templates=[LicenseTemplate("school", "teaching-only", notice)]
    )
    assert fuzzy_match.label == "teaching-only" and 0.6 <= fuzzy_match.score < 1
    assert other_matches == [[]] * 4


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        collect_license_matches(
            spark,
            ["text"],
            templates=[LicenseTemplate("loose", "loose", "no braces here")],
        )
