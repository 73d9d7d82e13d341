import random
import re
from itertools import groupby, pairwise

import pytest

from fundmill.files import segment
from fundmill.llm.repeated_passages import (
    documents_without_repeats,
    remove_repeated_passages,
    find_unit_starts,
)
from fundmill.llm.words import NormalizingWordTokenizer
from tests.comparing import values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_first_occurrence_of_duplicate_units(frame, monkeypatch, unit, separator):
    monkeypatch.setattr(segment, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(10)
    seen = set()
    rows = []
    expected = []
    phrases = ["Hello, wörld!", "hello WÖRLD", "hello", "wörld hello", "a 🙂 b"] + [
        "a\nb"
    ] * (unit == "paragraph")
    for doc_id in range(80, 0, -1):
        units = [
            rng.choice([*phrases, " ".join(prose(rng, 3))]) + separator
            for _ in range(rng.randint(1, 6))
        ]
        deduped_text = ""
        for text in units:
            words = tuple(re.findall(r"\w+", text.lower()))
            deduped_text += "" if words in seen else text
            seen.add(words)
        rows.append((doc_id, "".join(units)))
        expected.append((doc_id, deduped_text))

    actual = values(
        remove_repeated_passages(
            frame(DOCS_SCHEMA, rows), unit, min_words=1, rank="-doc_id"
        )
    )
    assert [row[:2] for row in actual] == expected[::-1]
    for (_, text, removed_spans), (_, original) in zip(actual, rows[::-1], strict=True):
        removed_offsets = {
            i for span in removed_spans for i in range(span["start"], span["end"])
        }
        assert text == "".join(
            char for i, char in enumerate(original) if i not in removed_offsets
        )


def test_removes_inline_passages_but_keeps_short_boilerplate(frame):
    rng, rows = random.Random(11), []

    def random_sentences(num_words, period_rate):
        return " ".join(
            word + "." * (rng.random() < period_rate) for word in prose(rng, num_words)
        )

    for i in range(60):
        passage = random_sentences(51, period_rate=0.12 * (i % 2))
        for doc_id in (i, 100 + i):
            rows.append(
                (
                    doc_id,
                    f"{random_sentences(40, 0.1)} {passage} {random_sentences(40, 0.1)}\nAll rights reserved.",
                )
            )
    max_removed_words = dict(
        values(
            remove_repeated_passages(frame(DOCS_SCHEMA, rows)),
            "doc_id",
            "array_max(removed.n_words)",
        )
    )
    assert all(
        max_removed_words[i] is None and 25 <= max_removed_words[100 + i] <= 51
        for i in range(60)
    )


def test_removes_duplicate_passage_of_one_repeated_word(frame):
    rows = [
        (1, "first " + "echo " * 30 + "end"),
        (2, "the second " + "echo " * 51 + "text"),
        (3, "echo " * 20),
    ]
    max_removed_words = dict(
        values(
            remove_repeated_passages(frame(DOCS_SCHEMA, rows)),
            "doc_id",
            "array_max(removed.n_words)",
        )
    )
    assert (
        max_removed_words[1] is None
        and 36 <= max_removed_words[2] <= 51
        and max_removed_words[3] is None
    )


def test_removes_duplicate_lines_and_paragraphs_of_any_length(spark, frame, tmp_path):
    words = prose(random.Random(12), 30)
    first, second, third = (" ".join(words[i : i + 10]) + "." for i in (0, 10, 20))
    original = f"Hello. {first} {second} {third} Thanks.\nAll rights reserved.\n\nwrapped in\ntwo ways"
    cases = [
        (original, original, []),
        (
            "Mine\n# ALL rights  reserved\n- item\nmine!\n\nEnd",
            "Mine\n- item\n\nEnd",
            ["line", "line"],
        ),
        ("wrapped\nin two ways\n\nOther", "Other", ["paragraph"]),
        (
            f"Look. {first} {second}\n{third} Bye.\nEnd",
            "Look. Bye.\n",
            ["passage", "line"],
        ),
        (
            "Thanks.\nWe say. All rights reserved.",
            "Thanks.\nWe say. All rights reserved.",
            [],
        ),
        ("Short\n\nnote", "Short\n\nnote", []),
        ("Short\n\nnote", "", ["line", "line"]),
        (original, "", ["passage"]),
    ]
    frame(DOCS_SCHEMA, enumerate(case[0] for case in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    deduped_df = documents_without_repeats(spark, str(tmp_path))
    assert values(
        deduped_df,
        "doc_id",
        "text",
        "removed.kind",
        "n_removed_chars",
        "n_removed_words",
    ) == [
        (
            doc_id,
            deduped_text,
            kinds,
            len(text) - len(deduped_text),
            len(re.findall(r"\w+", text)) - len(re.findall(r"\w+", deduped_text)),
        )
        for doc_id, (text, deduped_text, kinds) in enumerate(cases)
    ]


def test_lines_differing_by_sign_or_operator_are_not_duplicates(frame):
    lines = [
        "x = a + b",
        "x = a - b",
        "Balance: -5.00",
        "Balance: 5.00",
        "Balance: 5,00",
        "i++",
        "i--",
        "--i",
        "=",
    ]
    rows = [*enumerate(lines), (20, "X = A  + B."), (21, "balance: -5.00!")]
    actual = values(
        remove_repeated_passages(frame(DOCS_SCHEMA, rows), whole_lines=True),
        "doc_id",
        "text",
    )
    assert actual == [*enumerate(lines), (20, ""), (21, "")]


def test_line_and_sentence_deduplication_matches_sequential_reference(
    spark, frame, tmp_path
):
    rng = random.Random(13)
    seen = set()
    texts = []
    expected = []
    shared_sentences = [
        " ".join(prose(rng, rng.choice([3, 9, 11, 30]))) + "." for _ in range(12)
    ]

    def check_and_mark_seen(unit) -> bool:
        return unit in seen or bool(seen.add(unit))

    for _ in range(60):
        sentences = [
            *shared_sentences,
            *(" ".join(prose(rng, 6)) + "." for _ in range(6)),
        ]
        lines = [
            " ".join(rng.choices(sentences, k=rng.randint(1, 3)))
            for _ in range(rng.randint(1, 4))
        ]
        text = "\n\n".join(lines)
        words = re.findall(r"\w+", text)
        removed_mask = [
            is_duplicate
            for line in lines
            for is_duplicate in [check_and_mark_seen(line)] * len(line.split())
        ]
        sentence_spans = pairwise(
            [
                *find_unit_starts(text, NormalizingWordTokenizer()(text), "sentence"),
                len(words),
            ]
        )
        for is_duplicate, run in groupby(
            [(check_and_mark_seen(tuple(words[a:b])), a, b) for a, b in sentence_spans],
            key=lambda unit: unit[0],
        ):
            positions = [
                position for _, start, end in run for position in range(start, end)
            ]
            for position in positions * (is_duplicate and len(positions) >= 25):
                removed_mask[position] = True
        texts.append(text)
        expected.append(
            [
                word
                for word, is_removed in zip(words, removed_mask, strict=True)
                if not is_removed
            ]
        )

    frame(DOCS_SCHEMA, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = values(documents_without_repeats(spark, str(tmp_path)), "doc_id", "text")
    assert [re.findall(r"\w+", text) for _, text in actual] == expected


def test_edge_case_rows(frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "tie\ntie"),
        (20, "tie\ntie"),
        (None, "tie\nmine"),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "row", "rank", "removed"
    )
    expected = [
        (None, "mine"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "tie\n"),
        (20, "tie\n"),
    ]
    assert (
        values(remove_repeated_passages(docs_df, "line", min_words=1), "doc_id", "text")
        == expected
    )


def test_empty_table(frame):
    assert values(remove_repeated_passages(frame(DOCS_SCHEMA, []))) == []
