"""Near-duplicate clustering with SuperMinHash, LSH banding, exact verification and union-find.

1. Compute a signature of each text's word shingles, split it into bands, and deduplicate identical sets.
   Sets that share no band with another set need no further comparison.
2. Assign each remaining set a *leader*: the set in its buckets with the most band collisions. Each leader's sets
   are hash-partitioned into *cells* of bounded size, the leader is replicated to each, and every cell is verified
   on full sets. A set is thus shuffled once rather than once per band, and variants of one template take linear work.
3. A bucket is unresolved if it still spans multiple cells and multiple groups. Sets with too many unique shingles
   to reach the threshold are pruned, and the rest are repartitioned into new cells that are compared pairwise.
   Cells of sets already connected to the same leader skip each other, so only unconnected sets add work.
4. Compute connected components in Spark over the few remaining edges between the cells' groups.

Every pair that shares a band is verified or known to be connected; no bucket is capped. Banding is the only
approximation, and by default it misses a pair at the threshold with a probability of one in eight million.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment
from fundmill.functions.sql import to_ddl
from fundmill.llm.batches import map_batches, map_rows
from fundmill.llm.corpus import read_table
from fundmill.llm.superminhash import (
    compute_band_hashes,
    signatures,
    build_verified_forest,
)
from fundmill.llm.terms import iter_chunks
from fundmill.llm.words import shingle_set
from fundmill.operators.graph import connected_components
from fundmill.operators.joins import many_to_many_join, skew_join

_CHUNK_BYTES, _CHUNK_ROWS = 2 << 20, 4096
_SET_KEY_COLUMNS = ("set_hash", "set_check")
# Add a fixed per-set overhead, measured in shingles, which also bounds the number of small sets in a cell.
_LOAD_EXPR = "sum(n_shingles + 400)"


@dataclass(frozen=True)
class MinHashConfig:
    """Two texts match if their sets of ``shingle_words``-word shingles reach ``percent`` Jaccard similarity.

    Signatures have ``bands`` bands of ``band_rows`` rows each. ``cell_shingles`` bounds task memory
    and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4
    cell_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows, self.cell_shingles)
            < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and all other settings positive"
            )

    @property
    def miss_chance(self) -> float:
        """The false negative probability: the chance that a pair exactly at the threshold shares no band."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands


NEAR_DUPLICATE_CONFIG = MinHashConfig(
    shingle_words=4, percent=80, bands=40, band_rows=5
)


def _shingle_set_digest(shingles: np.ndarray) -> list[int]:
    """Return a shingle set's 128-bit digest, split into ``set_hash`` and ``set_check``."""
    return np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist()


def _compute_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES, _CHUNK_ROWS):
            sets = [
                shingle_set(text, config.shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            minhashes = signatures(
                np.concatenate(sets),
                np.array([*map(len, sets)]),
                config.bands * config.band_rows,
            )
            rows = zip(
                chunk["doc_id"].to_pylist(),
                sets,
                compute_band_hashes(minhashes, config.bands),
                strict=True,
            )
            yield from (
                (doc_id, *_shingle_set_digest(shingles), len(shingles), bands)
                for doc_id, shingles, bands in rows
            )

    return map_batches(
        docs,
        hash_batches,
        "doc_id long, set_hash long, set_check long, n_shingles long, bands array<long>",
    )


def _deduplicate_sets(doc_signatures: DataFrame) -> DataFrame:
    sets = (
        doc_signatures.where("n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles", "bands")
        .agg(expr("min(doc_id) AS first_doc"))
    )
    return sets.selectExpr("monotonically_increasing_id() AS set_id", "*")


def _explode_bands(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.selectExpr("set_id", *columns, "explode(bands) AS band")


def _candidates(sets: DataFrame) -> DataFrame:
    """Return sets with band collisions, keeping only the shared ``bands`` and summing their bucket sizes as ``popularity``."""
    buckets = (
        _explode_bands(sets)
        .groupBy("band")
        .agg(expr("count(1) AS size"))
        .where("size > 1")
    )
    return (
        skew_join(
            _explode_bands(sets),
            materialize(buckets, "buckets").join_side(row_bytes=32),
            "band",
        )
        .groupBy("set_id")
        .agg(expr("sum(size) AS popularity"), expr("collect_list(band) AS bands"))
        .join(sets.select("set_id", "set_hash", "first_doc", "n_shingles"), "set_id")
    )


def _assign_cells(candidates: DataFrame, cell_shingles: int) -> DataFrame:
    """Add each candidate's ``leader``, its home ``cell``, and the number of cells it leads as ``led_parts``."""
    members = _explode_bands(candidates, "popularity", "n_shingles")
    bucket_leaders = members.groupBy("band").agg(
        expr("max(struct(popularity, set_id)) AS favourite")
    )
    grouped_by_set = skew_join(members, bucket_leaders, "band").groupBy(
        "set_id", "n_shingles"
    )
    set_leaders = materialize(
        grouped_by_set.agg(expr("max(favourite).set_id AS leader")), "leaders"
    ).read()
    num_cells_expr = expr(
        f"least(count(1), ceil({_LOAD_EXPR} / {cell_shingles})) AS parts"
    )
    cell_counts = set_leaders.groupBy("leader").agg(num_cells_expr)
    home_cells = skew_join(set_leaders, cell_counts, "leader").selectExpr(
        "set_id", "leader", "xxhash64(leader, pmod(xxhash64(set_id), parts)) AS cell"
    )
    return candidates.join(home_cells, "set_id").join(
        cell_counts.toDF("set_id", "led_parts"), "set_id", "left"
    )


def _with_shingles(
    assignments: Segment, docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Add each candidate's full shingle set, recomputed from one representative text."""
    passthrough_columns = {
        name: assignments.columns[name]
        for name in ("set_id", "popularity", "bands", "cell", "led_parts")
    }

    def recompute_shingles(rows: Iterable[tuple]) -> Iterator[tuple]:
        for text, set_hash, *candidate in rows:
            shingles = shingle_set(text, config.shingle_words)
            # Check the hash because different texts may share a doc_id.
            if _shingle_set_digest(shingles)[0] == set_hash:
                yield *candidate, shingles

    representatives = assignments.only(["set_id", "first_doc"]).join_side(row_bytes=32)
    texts = (
        docs.join(representatives, expr("doc_id <=> first_doc"))
        .select("set_id", "text")
        .distinct()
    )
    rows = texts.join(assignments.read(), "set_id").select(
        "text", "set_hash", *passthrough_columns
    )
    return map_rows(
        rows, recompute_shingles, f"{to_ddl(passthrough_columns)}, shingles array<long>"
    )


def _verify_candidates(candidates: DataFrame, percent: int) -> DataFrame:
    columns = ("meeting", "set_id", "node", "side", "popularity", "bands", "shingles")
    comparison_groups = candidates.select(*columns).groupBy("meeting")
    return comparison_groups.applyInArrow(
        lambda group: build_verified_forest(group, percent), "src long, dst long"
    )


def _assign_home_meetings(shingled: DataFrame) -> DataFrame:
    led_cells_expr = "if(led_parts IS NULL, array(), transform(sequence(0L, led_parts - 1), part -> xxhash64(set_id, part)))"
    group_key_expr = f"explode(array_union(array(cell), {led_cells_expr})) AS meeting"
    return shingled.selectExpr("*", "set_id AS node", "0L AS side", group_key_expr)


def _with_node(sets: DataFrame, roots: DataFrame) -> DataFrame:
    return sets.join(roots, "set_id", "left").selectExpr(
        "*", "coalesce(root, set_id) AS node"
    )


def _find_unresolved_sets(assignments: DataFrame) -> DataFrame:
    """Return sets in ``buckets`` that span multiple cells and nodes, with each bucket's ``smallest`` set size."""
    members = _explode_bands(assignments, "leader", "cell", "n_shingles", "node")
    spans_expr = expr("min(cell) < max(cell) AND min(node) < max(node) AS spans")
    buckets = members.groupBy("band").agg(
        expr("min(n_shingles) AS smallest"), spans_expr
    )
    return (
        skew_join(members, buckets.where("spans").drop("spans"), "band")
        .groupBy("set_id", "leader", "node", "n_shingles")
        .agg(expr("collect_list(struct(band, smallest)) AS buckets"))
    )


def _filter_linkable_sets(
    unresolved: DataFrame, shingled: DataFrame, percent: int
) -> DataFrame:
    """Keep sets with enough non-unique shingles to reach the threshold in some bucket, listing those buckets as ``bands``."""
    unique_shingle_counts = (
        shingled.join(unresolved, "set_id", "left_semi")
        .selectExpr("set_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(expr("min(set_id) AS set_id"), expr("count(1) AS holders"))
        .where("holders = 1")
        .groupBy("set_id")
        .agg(expr("count(1) AS n_own"))
    )
    can_match_expr = f"{100 + percent} * n_shared >= {percent} * (n_shingles + greatest(bucket.smallest, n_shared))"
    return (
        unresolved.join(unique_shingle_counts, "set_id", "left")
        .selectExpr("*", "n_shingles - coalesce(n_own, 0) AS n_shared")
        .selectExpr(
            "set_id",
            "leader",
            "node",
            "n_shingles",
            f"filter(buckets, bucket -> {can_match_expr}).band AS bands",
        )
        .where("size(bands) > 0")
    )


def _reassign_cells(linkable: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign each set a new ``cell``: an inner cell if it is connected to its leader, otherwise an outer cell."""
    side_filters = {"inner": "node = leader", "outer": "node <> leader"}
    load_exprs = (
        expr(f"{_LOAD_EXPR} FILTER (WHERE {condition}) AS {side}_load")
        for side, condition in side_filters.items()
    )
    # When few sets are unconnected they are cheap to replicate, so use smaller cells to increase parallelism.
    capacity_expr = f"least(greatest(outer_load, {cell_shingles} / 8), {cell_shingles})"
    num_cells_expr = (
        f"ceil(if(node = leader, inner_load, outer_load) / {capacity_expr})"
    )
    cell_expr = f"xxhash64(leader, node = leader, pmod(xxhash64(set_id), {num_cells_expr})) AS cell"
    return skew_join(
        linkable, linkable.groupBy("leader").agg(*load_exprs), "leader"
    ).selectExpr("*", cell_expr)


def _guest_visits(dealt: DataFrame, shingled: DataFrame) -> DataFrame:
    """Replicate each set once per cell, including its own, in which it shares a band with a set from another node."""
    set_bands = _explode_bands(dealt, "node", "cell")
    cell_bands = set_bands.groupBy("band", expr("cell AS host")).agg(
        expr("min(node) AS low"), expr("max(node) AS high")
    )
    cell_pairs_by_set = (
        many_to_many_join(
            set_bands, cell_bands, ["band"], also="NOT (node = low AND node = high)"
        )
        .groupBy("set_id", "node", expr("cell AS side"))
        .agg(
            expr(
                "collect_set(xxhash64(least(cell, host), greatest(cell, host))) AS meetings"
            )
        )
    )
    return shingled.join(cell_pairs_by_set, "set_id").selectExpr(
        "*", "explode(meetings) AS meeting"
    )


def _compute_components(
    docs: DataFrame, sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return every set with its ``first_doc`` and its connected ``component``."""
    candidates = materialize(_candidates(sets), "candidates").read()
    assignments = materialize(_assign_cells(candidates, config.cell_shingles), "cells")
    shingled = materialize(_with_shingles(assignments, docs, config), "shingles").read()
    # A leader sorts first in the cells it leads, so a set is only assigned a root in its home cell.
    roots = materialize(
        _verify_candidates(_assign_home_meetings(shingled), config.percent).toDF(
            "set_id", "root"
        ),
        "roots",
    ).read()
    edges = roots.join(roots.selectExpr("root AS set_id").distinct(), "set_id").toDF(
        "src", "dst"
    )
    if (
        unresolved := materialize(
            _find_unresolved_sets(_with_node(assignments.read(), roots)), "unsettled"
        )
    ).row_count:
        linkable = materialize(
            _filter_linkable_sets(unresolved.read(), shingled, config.percent),
            "hopeful",
        ).read()
        replicated_sets = _guest_visits(
            _reassign_cells(linkable, config.cell_shingles), shingled
        )
        edges = edges.union(_verify_candidates(replicated_sets, config.percent))
    members = skew_join(
        _with_node(sets, roots), connected_components(edges), "node", "left"
    )
    return members.selectExpr(
        *_SET_KEY_COLUMNS, "first_doc", "coalesce(component, node) AS component"
    )


def minhash_components(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster rows by near-duplicate ``text``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split on ASCII whitespace, and A-Z are lower-cased. ``component_id`` is the minimum id
    in the row's connected component, and the row with that id is marked as ``kept``.

    A text that is null or has no words has no shingles and matches nothing. A text with too few words forms one
    shingle, and long texts are not truncated. The similarity threshold is inclusive. Duplicate rows get the same
    result, and a shared id alone does not connect rows. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.selectExpr("bigint(doc_id)", "text")
    doc_signatures = materialize(_compute_signatures(docs, config), "signatures").read()
    sets = materialize(_deduplicate_sets(doc_signatures), "sets").read()
    members = materialize(_compute_components(docs, sets, config), "members").read()
    component_ids = members.groupBy("component").agg(
        expr("min(first_doc) AS least_doc")
    )
    set_components = skew_join(members, component_ids, "component").select(
        *_SET_KEY_COLUMNS, "least_doc"
    )
    return skew_join(
        doc_signatures, set_components, _SET_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least_doc, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def document_minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    return minhash_components(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
