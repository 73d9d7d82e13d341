import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.llm import decontamination
from fundmill.llm.decontamination import (
    TilingConfig,
    document_contamination,
    drop_contaminated,
    find_leaks,
    find_greedy_tiles,
)
from tests.comparing import values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tiles_by_brute_force(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == text[text_start : text_start + length]
                ):
                    (
                        item[item_start : item_start + length],
                        text[text_start : text_start + length],
                    ) = [None] * length, [()] * length
                    tiles.append((item_start, text_start, length))
    return tiles


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiles_match_brute_force(item, text, min_match):
    actual = find_greedy_tiles(
        np.array(item, np.int64), np.array(text, np.int64), min_match
    )
    assert actual == tiles_by_brute_force(item, text, min_match)


def test_finds_reordered_and_reformatted_passages_with_correct_offsets(frame):
    rng = random.Random(2)
    item = prose(rng, 24)
    filler = " ".join(prose(rng, 20_000))
    first, second, third = (" ".join(item[start : start + 8]) for start in (0, 8, 16))
    texts = {
        1: f"🙂 {filler} {' '.join(item)}",
        2: f"{third}; and then {second.upper()}.\n“{first}”",
        3: " ".join(item[:12]),
        4: " ".join(item[:11]),
        5: f"{first} {first} {first}",
        6: " ".join(reversed(item)),
    }
    docs = frame(DOCS_SCHEMA, [*texts.items(), *enumerate(EDGE_CASE_TEXTS, start=10)])
    items = frame(
        ITEMS_SCHEMA,
        [(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "?!"), (None, "")],
    )
    leaks = values(
        find_leaks(
            with_conflicting_columns(docs, "item_id", "seeds"),
            with_conflicting_columns(items, "item"),
        )
    )

    assert [leak[:3] for leak in leaks] == [(1, 7, 1.0), (2, 7, 1.0), (3, 7, 0.5)]
    matched_spans = [
        [texts[doc_id][tile["start"] : tile["end"]] for tile in tiles]
        for doc_id, _, _, tiles in leaks
    ]
    assert matched_spans == [
        [" ".join(item)],
        [third, second.upper(), first],
        [texts[3]],
    ]


def test_filter_and_seed_join_find_all_pairs_when_filter_is_saturated(
    frame, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 4)
    rng = random.Random(3)
    config = TilingConfig(min_match=3, percent=60, min_words=1)
    docs, items = (
        [
            (row_id, " ".join(rng.choices("abcde", k=rng.randint(3, max_length))))
            for row_id in range(count)
        ]
        for count, max_length in [(40, 60), (10, 16)]
    )
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            words = re.findall(r"\w", item)
            covered = sum(
                length for _, _, length in tiles_by_brute_force(words, text.split(), 3)
            )
            if 100 * covered >= 60 * len(words):
                expected.append((doc_id, item_id, covered / len(words)))
    assert len(expected) > 10
    assert (
        values(
            find_leaks(
                frame(DOCS_SCHEMA, docs), frame(ITEMS_SCHEMA, items), config
            ).drop("tiles")
        )
        == expected
    )


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(frame):
    leak = "one two three four five"
    docs = with_conflicting_columns(
        frame(
            DOCS_SCHEMA, [(1, leak), (1, leak), (1, "fine"), (None, leak), (None, None)]
        )
    )
    clean_df = drop_contaminated(docs, frame(ITEMS_SCHEMA, [(None, leak)]))
    assert clean_df.dtypes == docs.dtypes and values(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "fine"),
    ]


def test_reports_contamination_per_row_including_short_and_unsegmented_items(
    spark, frame, tmp_path
):
    chinese = "长江是中国最长的河流。它流入哪个海？"
    items = [
        (1, "Who wrote Middlemarch?"),
        (2, chinese),
        (3, "Xylophone"),
        (4, "one two three four five"),
    ]
    rows = [
        (None, "So, who wrote  MIDDLEMARCH then"),
        (None, "who wrote this"),
        (1, f"问题abc{chinese}答案"),
        (1, "长江很长"),
        *[(2, "a xylophone: one two three four five")] * 2,
        (3, "xylophones"),
        (4, None),
    ]
    frame(DOCS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    frame(ITEMS_SCHEMA, items).write.parquet(str(tmp_path / "benchmark.parquet"))
    contamination_df = document_contamination(spark, str(tmp_path))
    assert values(
        contamination_df,
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "concat(tiles.start, tiles.end)",
    ) == [
        (None, False, 0, None, []),
        (None, True, 1, 1, [4, 26]),
        (1, False, 0, None, []),
        (1, True, 1, 2, [5, 22]),
        *[(2, True, 2, 3, [2, 11])] * 2,
        (3, False, 0, None, []),
        (4, False, 0, None, []),
    ]


def test_document_containing_entire_benchmark_is_tiled_per_item(frame):
    rng = random.Random(4)
    items = [(item_id, " ".join(prose(rng, 20))) for item_id in range(3000)]
    leaks = find_leaks(
        frame(DOCS_SCHEMA, [(1, " ".join(text for _, text in items))]),
        frame(ITEMS_SCHEMA, items),
    )
    assert values(leaks, "item_id", "coverage", "tiles[0].end - tiles[0].start") == [
        (n, 1, len(t)) for n, t in items
    ]


def test_empty_tables(frame):
    assert (
        values(
            find_leaks(frame(DOCS_SCHEMA, [(1, "a b c d e")]), frame(ITEMS_SCHEMA, []))
        )
        == []
    )
    assert (
        values(
            find_leaks(frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, "a b c d e")]))
        )
        == []
    )
