"""Tests for secret detection and masking. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from fundmill.llm.secret_scan import (
    CHARACTER_CLASSES,
    document_secrets,
    find_secrets,
    mask_secrets,
    max_window_entropy,
)
from tests.comparing import values
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns

RANDOM_KEY = "q7Zp2LxV9mKt4RbW8nYc3HdJ6sFg"
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def known_secrets_by_brute_force(text):
    spans_by_kind = [
        [
            match.span()
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 12
        ],
        [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ],
        [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ],
    ]
    spans = sorted(
        (start, kind_index, end)
        for kind_index, kind_spans in enumerate(spans_by_kind)
        for start, end in kind_spans
    )
    serialized_spans = ",".join(
        f"{('assign', 'access', 'hex')[kind_index]}:{start}:{end}"
        for start, kind_index, end in spans
    )
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_known_patterns_match_brute_force(spark, frame, tmp_path):
    rng = random.Random(7)
    fragments = "Token|apikey|API_KEY|secret|paſſword|=|=| : |\"|'| |\n|🙂|AKIA|ABCD234|00ff00ff|x.y".split(
        "|"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: 000000000000",
        "é🙂 00ff00ff00ff00ff," * 700,
        *("".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(300)),
    ]
    frame(DOCS_SCHEMA, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = [
        (
            *row[:-1],
            ",".join(
                span for span in row[-1].split(",") if not span.startswith("entropy")
            ),
        )
        for row in values(document_secrets(spark, str(tmp_path)))
    ]
    assert actual == [
        (doc_id, *known_secrets_by_brute_force(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert all(any(row[column_index] for row in actual) for column_index in (1, 2, 3))


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_brute_force(frame, characters):
    rng = random.Random(8)
    window_size = characters.window

    def expected_max_entropy(run):
        window_counts = (
            Counter(run[i : i + window_size]).values()
            for i in range(len(run) - window_size + 1)
        )
        return max(
            -sum(
                count / window_size * math.log2(count / window_size) for count in counts
            )
            for counts in window_counts
        )

    runs = sorted(
        "".join(rng.choices(characters.alphabet[:n], k=window_size + rng.randrange(n)))
        for n in range(1, 70)
    )
    # Repartition so that the expression goes through the optimizer as it would on a real table.
    actual = values(
        frame("run string", zip(runs)).repartition(2),
        "run",
        max_window_entropy("run", characters),
    )
    assert [entropy for _, entropy in actual] == pytest.approx(
        list(map(expected_max_entropy, runs)), abs=1e-6
    )


def test_entropy_detects_unknown_keys_and_allow_list_suppresses_false_positives(frame):
    secret_texts = [
        RANDOM_KEY,
        "z" * 500 + RANDOM_KEY + "z" * 500,
        "9F3A7C1E5B2D8046FA17",
    ]
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "QuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-brown_fox/jumps/lazy-2024",
        "3f2b8c1e-9d47-4a65-b0e3-7c5a1f9d2e68",
        string.ascii_letters,
        "EXAMPLE" + RANDOM_KEY,
        "Ab1" * 20,
        "Word" * 5000,
    ]
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (doc_id, f"🙂 {text}.")
            for doc_id, text in enumerate(secret_texts + benign_texts)
        ],
    )
    assert values(find_secrets(docs_df), "doc_id", "inline(spans)") == [
        (0, "entropy_base64", 2, 30),
        (1, "entropy_base64", 2, 1030),
        (2, "entropy_base36", 2, 22),
        (2, "entropy_base64", 2, 22),
        (2, "entropy_hex", 2, 22),
    ]
    assert values(
        find_secrets(docs_df, allow_list=[]).where("size(spans) > 0"), "doc_id"
    ) == list(range(9))


@pytest.mark.parametrize(
    "letters",
    [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters + "+/"],
)
def test_masks_random_keys_outside_assignments(frame, letters):
    # The keys are randomly generated, not real credentials.
    rng = random.Random(9)
    key_lengths = (20, 23, 24, 32, 40)
    rows = [
        (n, f"use {''.join(rng.choices(letters + string.digits, k=n))} here")
        for n in key_lengths * 200
    ]
    masked_counts = Counter(
        values(
            mask_secrets(frame(DOCS_SCHEMA, rows)).where("text = 'use [SECRET] here'"),
            "doc_id",
        )
    )
    assert all(
        masked_counts[n] >= (180 if n < 32 else 196) for n in key_lengths
    ), masked_counts


def test_preserves_urls_paths_and_identifiers_but_masks_embedded_keys(frame):
    benign_texts = """https://en.wikipedia.org/wiki/List_of_HTTP_status_codes XMLHttpRequestEventTarget
        https://docs.example.org/en/v2.14/user_guide/quickstart.html#working-with-JSON-files
        /usr/lib/x86_64-linux-gnu/gdk-pixbuf-2.0/loaders org/apache/spark/sql/catalyst/UnsafeRowConverter
        numpy-2.1.0-cp313-cp313-manylinux_2_17_x86_64.whl MAX_BROADCAST_JOIN_THRESHOLD_KB getElementsByTagNameNS
        https://news.example.com/2024/05/17/why-the-UK-voted-for-change-48213 convertUTF16ToBase64String
        https://img.example.io/badge/powered%20by-OpenFOCUS-orange.svg""".split()
    secret_cases = {
        f"https://host.test/example/{RANDOM_KEY}": "https://host.test/example/*",
        f"live_key_{RANDOM_KEY} here": "* here",
        f"data:image/png;base64,{RANDOM_KEY * 40_000}": "data:image/png;base64,*",
    }
    actual = values(
        mask_secrets(
            frame(DOCS_SCHEMA, enumerate([*benign_texts, *secret_cases])), "*"
        ),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [*benign_texts, *secret_cases.values()]


def test_detects_keys_across_block_boundaries_in_long_runs(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (
                offset,
                "Z9" * (offset // 2) + "9" * (offset % 2) + RANDOM_KEY[:16] + "Z9" * 9,
            )
            for offset in range(100, 160)
        ],
    )
    assert values(mask_secrets(docs_df, "*"), "text") == ["*"] * 60


def test_masking_changes_only_the_secrets(frame):
    rows = [
        (1, f'🙂 token = "00ff00ff00ff00ff" or {RANDOM_KEY}', 0),
        (1, "0000000000000000 é 1111111111111111AKIAZZZZZZZZZZZZZZ!", 0),
        (2, "nothing to hide", 99),
        (2, "nothing to hide", 99),
        (3, "", 0),
        (None, None, None),
    ]
    docs_df = with_conflicting_columns(
        frame(f"{DOCS_SCHEMA}, n_chars long", rows), "spans", "masked", "hits"
    )
    masked_df = mask_secrets(docs_df, "*")
    assert masked_df.dtypes == docs_df.dtypes
    assert values(masked_df, "doc_id", "text", "n_chars") == [
        rows[5],
        (1, "* é *!", 6),
        (1, '🙂 *" or *', 9),
        *rows[2:5],
    ]


def test_empty_table(frame):
    assert (
        values(find_secrets(frame(DOCS_SCHEMA, [])))
        == values(mask_secrets(frame(DOCS_SCHEMA, [])))
        == []
    )
