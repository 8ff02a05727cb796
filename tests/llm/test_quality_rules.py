"""Tests for per-host boilerplate line removal and the rejection of documents that are mostly boilerplate."""

import pytest
from pyspark.sql import functions as F

from pairloom.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    normalized_line,
)
from tests.llm.corpus import make_documents, generate_text

RULES = QualityRules(
    min_words=5, max_line_documents=4, min_line_documents=3, max_line_share=0.5
)
LONG_FOOTER = generate_text("footer", 40, per_line=40)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        *(
            (
                n,
                f"Cookie notice, {2000 + n}!\n{generate_text(n, 30)}\n---\nCOOKIE  NOTICE 7",
                "shop",
            )
            for n in range(5)
        ),
        *(
            (n, f"Four times only\n{generate_text(n, 30)}", "shop")
            for n in range(10, 14)
        ),
        *((n, generate_text("one page", 30), "shop") for n in range(20, 40)),
        (40, f"Cookie notice, 2000!\n{generate_text(40, 30)}", "blog"),
        *(
            (50 + n, f"{generate_text(n, n_words)}\n{LONG_FOOTER}", None)
            for n, n_words in enumerate([10, 90, 90])
        ),
        (60, "too short", "blog"),
        (61, None, "blog"),
    ]
    output_rows = apply_quality_rules(
        make_documents(spark, rows), rules=RULES
    ).collect()
    assert len(output_rows) == len(rows)
    return {row.doc_id: row for row in output_rows}


def test_removes_only_lines_over_frequency_limit_at_any_position(judged):
    assert [judged[n].text for n in range(5)] == [
        f"{generate_text(n, 30)}\n---" for n in range(5)
    ]
    assert (judged[0].n_removed_lines, judged[0].n_removed_chars, judged[0].kept) == (
        2,
        36,
        True,
    )
    assert judged[0].n_words == 37


def test_keeps_lines_at_frequency_limit_or_from_another_host(judged):
    assert judged[10].n_removed_lines == judged[40].n_removed_lines == 0


def test_duplicate_pages_do_not_count_as_boilerplate(judged):
    assert all(
        judged[n].kept and judged[n].text == generate_text("one page", 30)
        for n in range(20, 40)
    )


def test_small_host_uses_share_threshold_and_mostly_boilerplate_page_is_rejected(
    judged,
):
    assert [
        (judged[n].n_removed_lines, judged[n].depleted, judged[n].kept)
        for n in (50, 51)
    ] == [
        (1, True, False),
        (1, False, True),
    ]


def test_short_and_null_texts_fail_base_rules(judged):
    assert [
        (judged[n].text, judged[n].base_failed, judged[n].kept) for n in (60, 61)
    ] == [
        ("too short", True, False),
        (None, True, False),
    ]


def test_line_normalization_ignores_case_numbers_and_punctuation(spark):
    lines = F.lit(["  © 2019–2024 ÄRZTE, Inc.\r", "* * *"])
    assert spark.range(1).select(F.transform(lines, normalized_line)).first()[0] == [
        "0 0 ärzte inc",
        "",
    ]


def test_page_versions_keep_shared_lines_but_templated_pages_do_not(spark):
    article = generate_text("article", 300, per_line=100)
    template = generate_text("template", 200)
    footer = "\nSign up for our letter"
    versions = {
        "three": [
            f"Fetched on {day}\n{article}" for day in ("Monday", "Friday", "Sunday")
        ]
    }
    for host, count in (("thirty", 30), ("hundreds", 280)):
        versions[host] = [
            f"{article[: 5 * i]}x{article[5 * i :]}"
            for i in range(0, 280, 280 // count)
        ][:count]
    pages = [
        (text, host, "version") for host, texts in versions.items() for text in texts
    ]
    pages += [
        (generate_text(n, 80), host, "other")
        for host in versions
        for n in range(20 + len(versions[host]) // 3)
    ]
    pages += [
        (f"{template}\n{generate_text(n, 100)}", "templated", "template")
        for n in range(30)
    ]
    rows = [
        (doc_id, text + footer, host) for doc_id, (text, host, _) in enumerate(pages)
    ]
    for row in apply_quality_rules(make_documents(spark, rows)).collect():
        text, _, page_type = pages[row.doc_id]
        assert (
            row.depleted
            if page_type == "template"
            else (row.kept, row.text) == (True, text)
        )
