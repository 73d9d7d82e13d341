"""Detect and mask credentials in pure Spark SQL, without a shuffle.

Known formats are matched with regular expressions. Unknown formats are detected by entropy: a sliding
window moves over each long run of one character class, updating its character counts and Shannon entropy
incrementally, and the run is reported once a window reaches the threshold. Paths and identifiers can have
the entropy of a key, so a window is ignored if most of it lies in words or other allow-listed substrings.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from fundmill.functions.sql import literal, is_in
from fundmill.llm.arrays import let, prefix_sums
from fundmill.llm.corpus import read_table


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are reported if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are reported if ``window`` adjacent characters reach ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 18),
    SecretPattern("hex", "[0-9a-f]{16,}", 16),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base36_lower", string.ascii_lowercase + string.digits, 20, 3.5
    ),
    # If 24 characters reach 4 bits, any 20 of them reach this threshold, so the short window misses no long keys.
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.6
    ),
)

# Substrings of a run that are harmless regardless of entropy. A segment is the text between two separators.
_OPENS = "(?<![A-Za-z0-9])"
_CLOSES = "(?![A-Za-z0-9])[/_-]*+"
ALLOW_LIST = (
    # A segment containing a placeholder marker, a UUID, or an integrity hash.
    f"{_OPENS}(?=[A-Za-z0-9]*?(?i:example|placeholder|changeme|abcdefgh|01234567))[A-Za-z0-9]++",
    "(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "sha(?:256|384|512)-.*",
    # A segment that is a number, single-case or camel-case words, or a short word with a number.
    f"{_OPENS}(?:[0-9]++|(?:[A-Z]?[a-z]{{2,}}+)++|[A-Z]++|[0-9]{{0,3}}+[a-z]{{1,8}}+[0-9]{{0,3}}+){_CLOSES}",
    # Within any other segment, a word with a vowel near its start and no run of five consonants.
    f"(?:[A-Z]|{_OPENS})(?=[a-z]{{0,4}}[aeiouy])(?![a-z]{{0,40}}?[b-df-hj-np-tv-xz]{{5}})"
    "[a-z]{3,}+(?![0-9]++[a-z])[/_-]*+",
)

# Directories that precede a key in a path are not part of the key.
_LEADING_DIRS_PATTERN = "^(?:/?[a-z]{3,}+/)*+"

# Sums of c * log2(c) use fixed-point arithmetic so that rounding errors do not accumulate along a run.
_FIXED_POINT_SCALE = 1 << 30
_WINDOWS_PER_BLOCK = 128


def max_window_entropy(
    run: str, char_class: CharacterClass, allowed_mask: str | None = None
) -> str:
    """Build SQL for the maximum window entropy of a run, in bits per character. The run must fill at least one window.

    For counts c in a window of size w, entropy is log2(w) - sum(c * log2(c)) / w. Each step updates only the
    counts of the incoming and outgoing characters. Counts are bit-packed into a few integers.
    ``allowed_mask`` has a 0 or 1 per character, and a window with more 1s than 0s is treated as having zero entropy.
    """
    width = char_class.window
    count_bits = char_class.window.bit_length()
    counts_per_lane = 63 // count_bits
    entropy_terms = [
        round(_FIXED_POINT_SCALE * count * math.log2(count or 1))
        for count in range(width + 2)
    ]
    deltas_expr = f"array({', '.join(f'{after - before}L' for before, after in zip(entropy_terms, entropy_terms[1:]))})"

    def unpack_count(symbol: str) -> str:
        return f"int(state.counts[{symbol}.lane] DIV {symbol}.unit % {1 << count_bits})"

    index_expr = f"(instr({literal(char_class.alphabet)}, letter) - 1)"
    symbol_expr = f"""struct(int({index_expr} DIV {counts_per_lane}) AS lane, shiftleft(1L, {index_expr} % {counts_per_lane} * {count_bits}) AS unit,
        {f"int(substr({allowed_mask}, n + 1, 1))" if allowed_mask else 0} AS excused)"""
    num_lanes = math.ceil(len(char_class.alphabet) / counts_per_lane)
    initial_state = f"struct(array_repeat(0L, {num_lanes}) AS counts, 0L AS mass, 0 AS spared, {entropy_terms[width]}L AS lowest)"
    next_state = let(
        {
            "enters": "symbols[i]",
            "leaves": f"if(i < {width}, struct(0 AS lane, 0L AS unit, 0 AS excused), symbols[i - {width}])",
            "new_mass": f"""state.mass + if(enters.lane = leaves.lane AND enters.unit = leaves.unit, 0,
                {deltas_expr}[{unpack_count("enters")}] - if(i < {width}, 0, {deltas_expr}[{unpack_count("leaves")} - 1]))""",
            "new_spared": "state.spared + enters.excused - leaves.excused",
        },
        f"""struct(
            transform(state.counts, (packed, lane) ->
                packed - if(lane = leaves.lane, leaves.unit, 0) + if(lane = enters.lane, enters.unit, 0)) AS counts,
            new_mass AS mass,
            new_spared AS spared,
            if(i + 1 < {width} OR 2 * new_spared > {width}, state.lowest, least(state.lowest, new_mass)) AS lowest)""",
    )
    min_sum_expr = let(
        {"symbols": f"transform(split({run}, ''), (letter, n) -> {symbol_expr})"},
        f"aggregate(sequence(0, size(symbols) - 1), {initial_state}, (state, i) -> {next_state}).lowest",
    )
    return f"({entropy_terms[width]}L - {min_sum_expr}) / {_FIXED_POINT_SCALE * width}D"


def _is_high_entropy(
    run: str, char_class: CharacterClass, allow_list: Sequence[str]
) -> str:
    """Build a SQL predicate that scans a run block by block and stops at the first with a high-entropy window."""
    width = char_class.window
    allowed_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    # Padding allow-listed substrings with spaces puts them at the odd indices of the split.
    pieces_expr = (
        f"split(regexp_replace({run}, {literal(allowed_pattern)}, ' $0 '), ' ')"
    )
    mask_expr = f"concat_ws('', transform({pieces_expr}, (piece, p) -> repeat(string(p % 2), length(piece))))"
    # Slice binary values because, unlike strings, they do not have to be scanned from the start.
    block_slices = {
        name: f"string(substr(all_{name}, at + 1, {_WINDOWS_PER_BLOCK + width - 1}))"
        for name in ("block", "marks")
    }
    prefilter = f"""2 * length(replace(marks, '1')) >= {width}
        AND log2(size(array_distinct(split(block, '')))) >= {char_class.min_bits}"""
    block_predicate = let(
        block_slices,
        f"{prefilter} AND {max_window_entropy('block', char_class, 'marks')} >= {char_class.min_bits}",
    )
    return let(
        {"all_block": f"binary({run})", "all_marks": f"binary({mask_expr})"},
        f"exists(sequence(0, length({run}) - {width}, {_WINDOWS_PER_BLOCK}), at -> {block_predicate})",
    )


def _match_spans(
    text: str,
    pattern: str,
    condition: str,
    kind: str,
    rank: int,
    prefix_length: str = "0",
) -> str:
    """Build SQL for the spans of the leftmost, non-overlapping matches whose ``hit`` satisfies ``condition``.

    Each span excludes the first ``prefix_length`` characters of its match.
    """
    spans_expr = let(
        {
            "gaps": f"split({text}, {literal(pattern)})",
            "ends": prefix_sums(
                "transform(hits, (hit, h) -> length(gaps[h]) + length(hit))"
            ),
        },
        f"""array_compact(transform(hits, (hit, h) -> CASE WHEN {condition} THEN named_struct(
            'start', ends[h] - length(hit) + {prefix_length}, 'rank', {rank}, 'end', ends[h], 'kind', {literal(kind)}
        ) END))""",
    )
    matches_expr = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let({"hits": matches_expr}, f"if(size(hits) > 0, {spans_expr}, array())")


def _find_all_spans(
    text: str, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> str:
    span_exprs, entropy_exprs = [], []
    for rank, rule in enumerate(SECRET_PATTERNS):
        length_check = f"length(regexp_extract(hit, {literal(rule.pattern)}, {rule.group})) >= {rule.min_length}"
        span_exprs.append(
            _match_spans(text, rule.pattern, length_check, rule.kind, rank)
        )
    dir_prefix_length = f"length(regexp_extract(hit, {literal(_LEADING_DIRS_PATTERN)}, 0)) % length(hit)"
    for rank, char_class in enumerate(classes, len(SECRET_PATTERNS)):
        run_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        entropy_exprs.append(
            _match_spans(
                text,
                run_pattern,
                _is_high_entropy("hit", char_class, allow_list),
                char_class.kind,
                rank,
                dir_prefix_length,
            )
        )
    if entropy_exprs:
        # Most texts have no long run of printable ASCII, so one cheap regex check skips the entropy scan.
        long_run_pattern = literal(
            f"(?<![!-~])[!-~]{{{min(char_class.window for char_class in classes)}}}"
        )
        span_exprs.append(
            f"if({text} RLIKE {long_run_pattern}, concat({', '.join(entropy_exprs)}), array())"
        )
    sorted_spans = f"sort_array(concat({', '.join(span_exprs)}))"
    return f"transform({sorted_spans}, span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end))"


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of the secrets in its ``text``.

    Offsets are zero-based code points, and the end is exclusive. A span covers the whole match, so an
    assignment's span includes the variable name. Spans are sorted by start, then by kind in definition order,
    and spans of different kinds may overlap. Alphabets must be printable ASCII. The allow-list applies
    only to entropy-based detection.

    Null or empty texts have no spans, and long texts are scanned in full. Rows with a null or duplicate
    id are scanned independently. Other columns are ignored, and empty input returns no rows.
    """
    # Wrap the spans in a generator so they are evaluated once, however often they are referenced.
    return docs.selectExpr(
        "doc_id",
        f"explode_outer(array({_find_all_spans('text', classes, allow_list)})) AS spans",
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the spans that :func:`find_secrets` reports in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping or adjacent spans share one mask. When a text changes, ``n_chars`` is updated if that
    column exists. All other rows, including those with a null text, are unchanged.
    """
    # With starts and ends sorted independently, text is unmasked exactly where an end precedes the next start.
    masked_expr = let(
        {
            "letters": "split(document.text, '')",
            "froms": "array_prepend(sort_array(spans.end), 0L)",
            "tos": "array_append(spans.start, bigint(size(letters)))",
        },
        f"""array_join(transform(tos, (to, i) -> CASE WHEN to > froms[i] OR i IN (0, size(spans))
            THEN concat_ws('', slice(letters, int(froms[i]) + 1, int(to - froms[i]))) END), {literal(mask)})""",
    )
    masked_or_null = let(
        {"spans": _find_all_spans("document.text", classes, allow_list)},
        f"if(size(spans) > 0, {masked_expr}, NULL)",
    )
    masked_df = docs.select(struct("*").alias("document")).selectExpr(
        "*", f"explode_outer(array({masked_or_null})) AS masked"
    )
    document = col("document").withField("text", coalesce("masked", "document.text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", coalesce(length("masked"), "document.n_chars")
        )
    return masked_df.select(document.alias("document")).select("document.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per known pattern, a digest of those spans, and all spans as a string."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [rule.kind for rule in SECRET_PATTERNS]
    pattern_spans = f"filter(spans, span -> {is_in('span.kind', kinds)})"
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
