"""Tests for secret detection and redaction. All credentials are fake.

Strong patterns are always reported; weak patterns require a complementary match nearby.
"""

import random
import re

import pytest

from releasewake.llm.secrets import (
    DETECTORS,
    SECRET,
    redact_secrets,
    run_secret_scan,
    scan_secrets,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import sha256, find_strong_secrets
from tests.llm.texts import make_edge_case_documents, add_conflicting_columns

FAKE_ACCESS_KEY_ID = "AKIA" + 4 * "TEST"
FAKE_SECRET_KEY = 4 * "MadeUp/123"
FAKE_HEX_TOKEN = 3 * "0123abcd"
TEXT_FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:-1],
        FAKE_SECRET_KEY,
        "token",
        "PassWd",
        "api_key",
        "toKen",
        "ſecret",
    ),
    *("user", "pwd", "host", "db://", "me:pw@", "abcde", "😀", "\n", "\n \n", " " * 25),
    *3 * ["=", ":", " ", '"'],
]


def make_noisy_texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size))
        for size in [5_000, *rng.choices(range(40), k=400)]
    ]


def find_linked_secrets_brute_force(text, max_distance):
    candidates = [
        (match.start(), rank, match.end(), detector)
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.value_group]) >= detector.min_length
        and re.search(detector.value_pattern or "", match[detector.value_group])
    ]

    def is_reported(start, rank, end, detector):
        is_linked = any(
            (detector.role == SECRET) != (other.role == SECRET)
            and max(start, other_start) - min(end, other_end) <= max_distance
            and not re.search(
                r"\n *\n", text[min(end, other_end) : max(start, other_start)]
            )
            for other_start, _, other_end, other in candidates
        )
        is_contained = any(
            other.is_strong and a <= start and end <= b for a, _, b, other in candidates
        )
        return detector.is_strong or is_linked and not is_contained

    return [(c[3].kind, c[0], c[2]) for c in sorted(candidates) if is_reported(*c)]


def test_strong_spans_match_brute_force_on_sample_edge_case_and_noisy_texts(
    spark, corpus, corpus_of
):
    rows = make_edge_case_documents() + [row[:2] for row in corpus.documents.collect()]
    rows += enumerate(
        [*make_noisy_texts(), "token=token: abcdefg", f"😀{FAKE_HEX_TOKEN} " * 3_000],
        5_000,
    )
    expected = []
    for doc_id, text in rows:
        spans = find_strong_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans)))
        )
    actual = run_secret_scan(spark, corpus_of(documents=rows).folder)
    assert_rows_equal(actual.drop("spans", "n_linked"), expected)


def test_linked_secrets_match_brute_force(corpus_of):
    texts = make_noisy_texts()
    actual = scan_secrets(
        corpus_of(documents=enumerate(texts)).documents, reach=30
    ).collect()
    spans = [
        [(match.kind, match.start, match.end) for match in row.secrets]
        for row in actual
    ]
    assert spans == [find_linked_secrets_brute_force(text, 30) for text in texts]
    assert {span[0] for doc_spans in spans for span in doc_spans} >= {
        "random_key",
        "account",
        "url",
        "host",
    }


def test_weak_matches_require_nearby_complementary_match_in_same_paragraph(corpus_of):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=ann host=db.example.com https://example.com": [],
        f"{FAKE_SECRET_KEY} pwd=abc": [],
        f"{FAKE_ACCESS_KEY_ID}{200 * ' '}{FAKE_SECRET_KEY}": ["access", "random_key"],
        f"{FAKE_SECRET_KEY}{201 * ' '}{FAKE_ACCESS_KEY_ID}": ["access"],
        f"{FAKE_ACCESS_KEY_ID}\r\n\r\n{FAKE_SECRET_KEY}": ["access"],
        "pwd=a!c\nuser: ann\nhost=db:5432": ["passphrase", "account", "host"],
        "login=ann password=abcdefgh": ["account", "assign"],
        "postgres://ann:pw@db/x": ["url", "url_password"],
        f"https://example.com/{FAKE_SECRET_KEY}": [],
    }
    actual = scan_secrets(corpus_of(documents=enumerate(cases)).documents).collect()
    assert {row.text: [match.kind for match in row.secrets] for row in actual} == cases


@pytest.mark.parametrize("passes", [1, 2])
def test_redaction_masks_only_values_and_is_idempotent(corpus_of, passes):
    cases = {
        None: None,
        "": "",
        "user=ann likes https://example.com": "user=ann likes https://example.com",
        FAKE_ACCESS_KEY_ID: "[REDACTED]",
        f'😀 token = "{FAKE_HEX_TOKEN}" and {FAKE_HEX_TOKEN}.': '😀 token = "[REDACTED]" and [REDACTED].',
        f"secret=x{FAKE_ACCESS_KEY_ID}x{FAKE_HEX_TOKEN}x end": "secret=[REDACTED] end",
        "user=ann pwd=a!c host=db": "user=[REDACTED] pwd=[REDACTED] host=db",
        "see redis://:pw@db/0": "see redis://:[REDACTED]@db/0",
    }
    docs = add_conflicting_columns(
        corpus_of(documents=[(None, text) for text in cases]).documents, "secrets"
    )
    for _ in range(passes):
        docs = docs.sparkSession.createDataFrame(
            redact_secrets(docs).collect(), docs.schema
        )
    assert docs.select("text", "secrets").collect() == [
        (text, "clash") for text in cases.values()
    ]


def test_handles_empty_input_and_uses_no_python_udf_or_shuffle(
    spark, corpus_of, capsys
):
    actual = run_secret_scan(spark, corpus_of().folder)
    assert actual.isEmpty()
    actual.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
