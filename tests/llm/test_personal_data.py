"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyscope.llm.personal_data import (
    find_personal_data,
    find_pii_spans,
    redact_personal_data,
)
from tests.llm.support import collect_by_doc_id, documents, plain_identifiers

TEXT_FRAGMENTS = [
    *"aZ@.-_ +()10é",
    "25",
    "256",
    "4111",
    "1111",
    "b.c",
    "1.2.",
    "+44 20",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "4" + "1" * 15, " dot ", " one ", "о", "\u200b"]
        ),
        max_size=30,
    ).map("".join)
)
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == plain_identifiers(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "written, kind, value",
    [
        ("kim [at] example [dot] com", "email", "kim@example.com"),
        ("kim(AT)example(DOT)co(.)uk", "email", "kim@example.co.uk"),
        ("kim dot lee at mail.example dot org", "email", "kim.lee@mail.example.org"),
        ("kim AT example.com", "email", "kim@example.com"),
        ("kim_at_example_dot_com", "email", "kim@example.com"),
        ("ｋｉｍ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email", "kim@example.com"),
        ("kіm@ехаmрlе.соm", "email", "kim@example.com"),
        ("k\u200bim@\u200dexample.com", "email", "kim@example.com"),
        ("kіm ［at］ example dоt com", "email", "kim@example.com"),
        ("192[.]0[.]2[.]7", "ip", "192.0.2.7"),
        ("one nine two dot zero dot two dot Seven", "ip", "192.0.2.7"),
        ("four triple one 1111 1111 one-one double one", "card", "4111 1111 1111 1111"),
        ("𝟒𝟏𝟏𝟏–1111–١١١١–1111", "card", "4111-1111-1111-1111"),
        ("plus one (202) five five five-oh one four two", "phone", "+1 (202) 5550142"),
        ("+49 drei null zwei drei eins zwei fünf 000", "phone", "+49 3023125 000"),
    ],
)
def test_obfuscated_pii_is_detected_at_original_offsets(written, kind, value):
    prefix = "😀 ﬁrst\u00ad, seven［dot］: "
    assert find_pii_spans(f"{prefix}{written}; thanks") == [
        (kind, len(prefix), len(prefix + written), value, True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Meet us at example.com at nine.",
        "Look at the dot com bubble.",
        "One or two of the three came, plus five others.",
        "four one one one 1111 1111 1112",
        "999 dot 1 dot 2 dot 3",
        "Это обычный текст.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_plain_match_is_kept_alongside_longer_obfuscated_match():
    assert [span[1:] for span in find_pii_spans("kіm@example.com")] == [
        (0, 15, "kim@example.com", True),
        (2, 15, "m@example.com", False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", " ", "+1 ", " at a", "one ", "a@b.c о "]
)
def test_adversarial_repetition_runs_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * (400_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_spans_are_reported_and_redacted(spark):
    texts = ["é kim [at] example.com, 192.0.2.7.", "nothing here", None]
    docs_df = documents(spark, texts, n_chars=[34, 99, None])
    spans = collect_by_doc_id(find_personal_data(docs_df))[0]["spans"]
    assert [tuple(span.values()) for span in spans] == [
        ("email", 2, 22, "kim@example.com", True),
        ("ip", 24, 33, "192.0.2.7", False),
    ]
    redacted_rows = sorted(redact_personal_data(docs_df).collect())
    assert redacted_rows == [
        (0, "é [EMAIL], [IP].", 16),
        (1, texts[1], 99),
        (2, None, None),
    ]


def test_peak_memory_is_bounded_on_long_homoglyph_text():
    text = (
        "\N{CYRILLIC SMALL LETTER O}\N{CYRILLIC SMALL LETTER ES}\N{CYRILLIC SMALL LETTER A} "
        * 100_000
    )
    tracemalloc.start()
    spans = find_pii_spans(
        f"{text}j\N{CYRILLIC SMALL LETTER O}\N{ZERO WIDTH SPACE}@example.org"
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert spans == [
        ("email", len(text), len(text) + 15, "jo@example.org", True)
    ] and peak_bytes < 20 * len(text)
