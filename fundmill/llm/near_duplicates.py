"""Exact Jaccard self-join on word shingles, and the near-duplicate clusters formed by its links.

1. Convert each text to a set of shingle hashes and deduplicate identical sets.
2. Prune sets that provably have too many unique shingles to match any other set. This eliminates
   most of a corpus while shuffling less data than the text itself.
3. Sort the shingles of the remaining sets by ascending frequency. Shingles that occur in exactly the
   same sets are merged into one weighted element, which keeps even long near duplicates compact.
4. Within a large family of near duplicates, derive all overlaps from the overlaps with its centre
   (:mod:`fundmill.llm.families`). Pairs of sets close to that centre are never enumerated.
5. Shuffle each set to the tasks that own the inverted lists of its prefix, where
   :mod:`fundmill.llm.set_join` finds all other links. Lists too large for a task are split into parts.
6. Tasks return link counts and a spanning forest instead of pairs. Spark merges the forests.

No step is approximate: barring a 64-bit hash collision, every link is found and counted exactly once.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment, read_parquet_paths
from fundmill.llm.batches import map_rows
from fundmill.llm.corpus import read_table, anti_join_docs
from fundmill.llm.families import (
    FAMILY_KEY_EXPR,
    diff_against_centres,
    derived_links,
    find_large_families,
)
from fundmill.llm.set_join import SortedSets, SkipJoin
from fundmill.llm.words import mixed, run_starts, shingle_set
from fundmill.operators.graph import connected_components
from fundmill.operators.joins import skew_join
from fundmill.operators.sets import union_all
from fundmill.session import get_shuffle_partitions

_POSTINGS_PER_BATCH = 1 << 20
_DOCUMENTS_PER_BUCKET = 4000
_MIN_BUCKETS = 128
_MIN_SETS_PER_PART = 100
# All sets in a core collapse to a single node in the link graph.
_NODE_EXPR = "coalesce(core, set_id) AS node"

# Yields a set's row index within a cell and the indices of its matches. Each link is emitted once.
Links = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that link two texts when their ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    ``part_elements`` bounds task memory, and a family of at least ``large_family`` distinct texts is
    joined through its centre. Neither setting affects the result.
    """

    shingle_words: int = 5
    percent: int = 75
    part_elements: int = 250_000
    large_family: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text. A text with too few words forms a single shingle."""
        return shingle_set(text, self.shingle_words)


def _shingle_set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """Return the 128-bit digest of a shingle set as ``(set_hash, set_check)``."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist())


def _bucket_postings(
    samples_by_set: dict[int, np.ndarray], num_buckets: int
) -> Iterator[tuple]:
    """Hash-partition the sampled shingles of a batch of sets, yielding one row of packed arrays per bucket.

    Equal shingles map to the same bucket and 32-bit code. A shingle that repeats within the batch is
    flagged as shared: only its first posting goes to its bucket and the rest are salted, so that
    frequent shingles do not cause skew.
    """
    shingles = np.concatenate(list(samples_by_set.values()))
    set_hashes = np.array(list(samples_by_set), np.int64).repeat(
        [len(sample) for sample in samples_by_set.values()]
    )
    order = shingles.argsort()
    is_first, is_shared = np.empty((2, len(order)), bool)
    is_first[order] = is_run_start = run_starts(shingles[order])
    is_shared[order] = ~(is_run_start & np.roll(is_run_start, -1))
    bucket_ids = (
        np.where(is_first, mixed(shingles), mixed(shingles ^ set_hashes)) % num_buckets
    )
    order = bucket_ids.astype(np.min_scalar_type(num_buckets)).argsort(kind="stable")
    for indices in np.split(order, run_starts(bucket_ids[order]).nonzero()[0])[1:]:
        postings = (
            shingles[indices].astype(np.int32),
            set_hashes[indices],
            is_shared[indices],
        )
        yield bucket_ids[indices[0]], None, tuple(array.tobytes() for array in postings)


def _count_unique_shingles(rows: pa.Table) -> pa.Table:
    """Return a bucket's document rows, plus correction rows that subtract each set's shared shingles from ``n_unique``."""
    codes, set_hashes, is_shared = (
        np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)
        for column, dtype in zip(
            rows["postings"].flatten(), (np.int32, np.int64, bool), strict=True
        )
    )
    order = codes.argsort()
    set_hashes = set_hashes[order]
    is_run_start = run_starts(codes[order])
    run_ids = is_run_start.cumsum() - 1
    in_multiple_sets = (
        np.bincount(run_ids, set_hashes != set_hashes[is_run_start][run_ids]) > 0
    )
    overlapping_sets, shared_counts = np.unique(
        set_hashes[in_multiple_sets[run_ids] | is_shared[order]], return_counts=True
    )
    documents = pa.Table.from_struct_array(
        rows["document"].drop_null().combine_chunks()
    )
    corrections = pa.table({"set_hash": overlapping_sets, "n_unique": -shared_counts})
    return pa.concat_tables([documents, corrections], promote_options="default")


def _prefilter_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's set digest and sampled shingle count (``n_unique``), plus correction rows.

    The sample is a fixed hash range, 1.6 times the fraction of shingles allowed to be unique. Correction
    rows have a null ``n_shingles``. Once they are applied, ``n_unique`` is a lower bound on the true count.
    """
    num_buckets = max(_MIN_BUCKETS, docs.count() // _DOCUMENTS_PER_BUCKET)
    max_sampled_hash = (
        min(2**64 * 16 * (100 - config.percent) // 1000, 2**64 - 1) - 2**63
    )

    def emit_postings(rows: Iterable[tuple]) -> Iterator[tuple]:
        samples_by_set, buffer_size = {}, 0
        for row_index, (doc_id, text) in enumerate(rows):
            shingles = config.shingles(text)
            set_hash, set_check = _shingle_set_digest(shingles)
            samples_by_set[set_hash] = sample = shingles[shingles <= max_sampled_hash]
            yield (set_hash + row_index) % num_buckets, (
                doc_id,
                set_hash,
                set_check,
                len(shingles),
                len(sample),
            ), None
            buffer_size += len(sample) + 1
            if buffer_size >= _POSTINGS_PER_BATCH:
                yield from _bucket_postings(samples_by_set, num_buckets)
                samples_by_set, buffer_size = {}, 0
        if samples_by_set:
            yield from _bucket_postings(samples_by_set, num_buckets)

    document_schema = (
        "doc_id long, set_hash long, set_check long, n_shingles long, n_unique long"
    )
    postings_schema = "codes binary, owners binary, known binary"
    # Sort for determinism: a retried task must produce the same batches and bucket assignments.
    sorted_df = docs.sortWithinPartitions("doc_id", "text")
    bucketed_df = map_rows(
        sorted_df,
        emit_postings,
        f"bucket long, document struct<{document_schema}>, postings struct<{postings_schema}>",
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _count_unique_shingles, document_schema
    )


def _deduplicate_sets(prefiltered_df: DataFrame, percent: int) -> DataFrame:
    """Return the distinct sets that have exact duplicates or are join candidates, each with a new ``set_id``."""
    corrections_df = (
        prefiltered_df.where("n_shingles IS NULL")
        .groupBy("set_hash")
        .agg(expr("sum(n_unique) AS correction"))
    )
    return (
        prefiltered_df.where("n_shingles > 0")
        .groupBy("set_hash", "set_check", "n_shingles", "n_unique")
        .agg(expr("min(doc_id) AS first_doc"), expr("count(1) AS copies"))
        .join(corrections_df, "set_hash", "left")
        .selectExpr(
            "*",
            f"100 * (n_unique + coalesce(correction, 0)) <= {100 - percent} * n_shingles AS may_link",
        )
        .where("may_link OR copies > 1")
        .selectExpr(
            "monotonically_increasing_id() AS set_id", "* EXCEPT (n_unique, correction)"
        )
    )


def _compute_set_shingles(
    sets_df: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``set_id`` and ``shingles``, computed from one representative text per set."""

    def shingle_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for set_id, set_hash, text in rows:
            shingles = config.shingles(text)
            # Different texts may share a doc_id, so verify the digest.
            if _shingle_set_digest(shingles)[0] == set_hash:
                yield set_id, shingles

    texts_df = docs.join(sets_df, expr("doc_id <=> first_doc")).select(
        "set_id", "set_hash", "text"
    )
    return map_rows(
        texts_df, shingle_rows, "set_id long, shingles array<long>"
    ).dropDuplicates(["set_id"])


def _build_weighted_elements(shingles_df: DataFrame) -> DataFrame:
    """Return the shared ``elements`` of each ``set_id``, sorted by ascending frequency.

    An element represents ``weight`` shingles that occur in exactly the same sets. Its ``signature`` is
    a hash of those set ids, and the smallest one, its ``anchor``, owns its inverted list. Members of a
    near-duplicate family share most anchors, so each is shuffled to only a few tasks.
    """
    postings_df = shingles_df.selectExpr("set_id", "explode(shingles) AS shingle")
    shared_shingles_df = (
        postings_df.groupBy("shingle")
        .agg(
            *map(
                expr,
                (
                    "count(1) AS holders",
                    "bit_xor(xxhash64(set_id)) AS signature",
                    "min(set_id) AS anchor",
                ),
            )
        )
        .where("holders > 1")
    )
    elements_df = shared_shingles_df.groupBy("holders", "signature", "anchor").agg(
        expr("min(shingle) AS shingle"), expr("count(1) AS weight")
    )
    return (
        skew_join(postings_df, elements_df, "shingle")
        .groupBy("set_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, signature, anchor, weight))) AS elements"
            )
        )
    )


def _prefix_anchors(percent: int) -> str:
    """Build the prefix filter SQL: the distinct anchors of elements whose suffix weight can still reach the threshold."""
    prefix_length = f"""aggregate(reverse(elements.weight), struct(0L AS rest, 0 AS length), (seen, weight) -> struct(
        seen.rest + weight AS rest, seen.length + int(100 * (seen.rest + weight) >= {percent} * n_shingles) AS length
    )).length"""
    return f"array_distinct(slice(elements.anchor, 1, {prefix_length}))"


def _cells(members: DataFrame, part_elements: int, *carried: str) -> DataFrame:
    """Replicate each member of an ``anchor`` to its join cells. A cell holds one or two parts of the anchor's sets.

    Sets in the same ``clique`` need no comparison, so an anchor's largest clique forms its inner parts, which
    are paired only with outer parts. Each anchor gets enough parts for every part to fit in a task, and for
    its share of the shuffle partitions to match its share of all candidate pairs.
    """
    largest_clique_expr = (
        "max(struct(size, load, clique)) FILTER (WHERE clique IS NOT NULL) AS largest"
    )
    anchor_stats = (
        members.groupBy("anchor", "clique")
        .agg(expr("count(1) AS size"), expr("sum(n_elements + 50) AS load"))
        .groupBy("anchor")
        .agg(
            expr("sum(size) AS size"),
            expr("sum(load) AS load"),
            expr(largest_clique_expr),
        )
        .where("size > coalesce(largest.size, 1)")
        .selectExpr(
            *("anchor", "largest.clique AS inner_clique"),
            *(
                "coalesce(largest.size, 0) AS inner_size",
                "size - inner_size AS outer_size",
            ),
            *(
                "coalesce(largest.load, 0) AS inner_load",
                "load - inner_load AS outer_load",
            ),
        )
    )
    anchor_stats = materialize(
        anchor_stats,
        "anchors",
        pairs="sum(double(outer_size) * (outer_size + 2 * inner_size))",
    )
    parts_per_member = (
        2
        * get_shuffle_partitions(members.sparkSession)
        / (anchor_stats.metrics["pairs"] or 1)
    ) ** 0.5

    def build_num_parts_expr(side: str) -> str:
        balanced_parts = (
            f"{side}_size * {min(parts_per_member, 1 / _MIN_SETS_PER_PART)}D"
        )
        return f"least(ceil(greatest({side}_load / {part_elements}, {balanced_parts})), {side}_size) AS {side}_parts"

    part_expr = "if(is_inner, outer_parts + pmod(xxhash64(set_id), inner_parts), pmod(xxhash64(set_id), outer_parts))"
    paired_parts_expr = "sequence(0, outer_parts + if(is_inner, 0, inner_parts) - 1)"
    return (
        skew_join(members, anchor_stats.join_side(row_bytes=64), "anchor")
        .selectExpr(
            "*",
            build_num_parts_expr("inner"),
            build_num_parts_expr("outer"),
            "coalesce(clique = inner_clique, false) AS is_inner",
        )
        .selectExpr(
            "*", f"{part_expr} AS part", f"explode({paired_parts_expr}) AS other"
        )
        .selectExpr(
            *(
                "anchor",
                "least(part, other) AS low",
                "greatest(part, other) AS high",
                "part",
            ),
            *("set_id", _NODE_EXPR, "copies", *carried),
        )
    )


def _find_skip_join_links(cell: pa.Table, percent: int) -> Links:
    """Yield the links between different cliques in a cell. The cell must be sorted by set size."""
    sizes, parts, cliques = (
        cell[name].to_numpy() for name in ("n_shingles", "part", "clique")
    )
    frequencies, signatures, weights, is_owned = (
        cell[name].chunk(0).flatten().to_numpy(zero_copy_only=False)
        for name in ("holders", "signature", "weight", "owned")
    )
    _, first_indices, element_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    frequency_order = frequencies[first_indices].argsort(kind="stable")
    first_indices = first_indices[frequency_order]
    lengths = cell["signature"].chunk(0).value_lengths().to_numpy()
    sets = SortedSets(
        sizes, lengths, frequency_order.argsort()[element_ids], weights[first_indices]
    )

    is_cross_part = cell["low"][0] != cell["high"][0]
    for probe, matches in SkipJoin(sets, is_owned[first_indices], percent).links():
        matches = matches[cliques[matches] != cliques[probe]]
        yield probe, (
            matches[parts[matches] != parts[probe]] if is_cross_part else matches
        )


def _self_join_cells(
    cells_df: DataFrame,
    sort_column: str,
    find_links: Callable[[pa.Table, int], Links],
    percent: int,
) -> DataFrame:
    """Self-join each cell, returning each linked set's count of matching documents and its local component ``root``."""

    def join_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(
            [(sort_column, "ascending"), ("set_id", "ascending")]
        ).combine_chunks()
        nodes = cell["node"].to_numpy()
        copies = cell["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = nodes.copy()
        for probe, matches in find_links(cell, percent):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            if (roots[matches] != roots[probe]).any():
                roots_to_merge = np.unique(np.append(roots[matches], roots[probe]))
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        return pa.table(
            {
                "set_id": cell["set_id"],
                "node": nodes,
                "root": roots,
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    output_schema = "set_id long, node long, root long, links long"
    return cells_df.groupBy("anchor", "low", "high").applyInArrow(
        join_cell, output_schema
    )


def _compute_links(
    weighted_df: DataFrame, config: SimilarityConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`_self_join_cells` results within and outside large families, and each family member's ``core``."""
    percent = config.percent
    part_elements = config.part_elements
    link_dfs = []
    family_members_df = read_parquet_paths(
        weighted_df.sparkSession,
        dict.fromkeys(("set_id", "family", "core"), "long"),
        [],
    )
    if (
        members_df := find_large_families(weighted_df, config.large_family)
    ) is not None:
        family_members_df = diff_against_centres(members_df, percent, count_links)
        members_df = family_members_df.selectExpr(
            "*", "family AS anchor", "core AS clique", "size(differences) AS n_elements"
        )
        cells_df = _cells(members_df, part_elements, "shortfall", "differences")
        link_dfs.append(_self_join_cells(cells_df, "part", derived_links, percent))

    members_df = weighted_df.join(
        family_members_df.selectExpr("set_id", "core", "~family AS clique"),
        "set_id",
        "left",
    )
    cells_df = _cells(
        members_df.selectExpr("* EXCEPT (anchors)", "explode(anchors) AS anchor"),
        part_elements,
        *(
            "coalesce(clique, set_id) AS clique",
            "n_shingles",
            "elements.holders",
            "elements.signature",
        ),
        *(
            "elements.weight",
            "transform(elements, element -> element.anchor = anchor) AS owned",
        ),
    )
    link_dfs.append(
        _self_join_cells(cells_df, "n_shingles", _find_skip_join_links, percent)
    )
    return materialize(union_all(link_dfs), "links").read(), family_members_df.select(
        "set_id", "core"
    )


def _compute_components(
    docs: DataFrame, sets: Segment, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each set's ``component_id`` and ``n_links``. ``n_links`` is only valid if ``count_links`` is true."""
    candidates = materialize(
        sets.read().where("may_link").select("set_id", "set_hash", "first_doc"),
        "linkable",
    )
    shingles_df = materialize(
        _compute_set_shingles(candidates.join_side(row_bytes=32), docs, config),
        "shingles",
    ).read()
    weighted_df = (
        _build_weighted_elements(shingles_df)
        .join(sets.read().select("set_id", "n_shingles", "copies"), "set_id")
        .where(
            f"100 * aggregate(elements.weight, 0L, (a, b) -> a + b) >= {config.percent} * n_shingles"
        )
        .selectExpr(
            "*",
            "size(elements) AS n_elements",
            f"{_prefix_anchors(config.percent)} AS anchors",
        )
    )
    weighted_df = materialize(
        weighted_df.selectExpr("*", f"{FAMILY_KEY_EXPR} AS family"), "elements"
    ).read()
    links_df, cores_df = _compute_links(weighted_df, config, count_links)

    components_df = connected_components(
        links_df.selectExpr("node AS src", "root AS dst")
    )
    members_df = (
        sets.read().join(cores_df, "set_id", "left").selectExpr("*", _NODE_EXPR)
    )
    core_sizes_df = (
        members_df.where("core IS NOT NULL")
        .groupBy("node")
        .agg(expr("sum(copies) AS core_copies"))
    )
    members_df = members_df.join(
        links_df.groupBy("set_id").agg(expr("sum(links) AS links")), "set_id", "left"
    )
    members_df = skew_join(
        members_df, components_df.join(core_sizes_df, "node", "full"), "node", "left"
    ).selectExpr(
        *(
            "set_hash",
            "set_check",
            "first_doc",
            "coalesce(component, node) AS component",
        ),
        "coalesce(core_copies, copies) - 1 + coalesce(links, 0) AS n_links",
    )
    members_df = materialize(members_df, "members").read()
    component_ids_df = members_df.groupBy("component").agg(
        expr("min(first_doc) AS component_id")
    )
    return skew_join(members_df, component_ids_df, "component").select(
        "set_hash", "set_check", "component_id", "n_links"
    )


def jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster rows by ``text`` similarity, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each.

    Words are split on ASCII whitespace, and A-Z are lowercased. ``component_id`` is the smallest id in
    the row's connected component, including its own, and ``n_links`` counts the other rows linked to it.
    If ``count_links`` is false, that column is omitted and the same clusters take fewer comparisons.

    A null or blank text has no shingles and no links. Long texts are not truncated. The threshold is
    inclusive. Duplicate rows link like any other identical texts, but a shared id alone does not create
    a link. A null id is never chosen as a component's id. Other columns are ignored, and empty input
    returns no rows.
    """
    docs = docs.selectExpr("bigint(doc_id)", "text")
    prefiltered_df = materialize(_prefilter_documents(docs, config), "screen").read()
    components_df = _compute_components(
        docs,
        materialize(_deduplicate_sets(prefiltered_df, config.percent), "sets"),
        config,
        count_links,
    )
    link_columns = ["coalesce(n_links, 0) AS n_links"] if count_links else []
    return skew_join(
        prefiltered_df.where("n_shingles IS NOT NULL"),
        components_df,
        ["set_hash", "set_check"],
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *link_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_components` cluster, preserving all columns.

    Rows that share an id, including null, are dropped only if none of them represents a cluster. If several
    represent the same cluster, as duplicate rows do, one row is kept per distinct text.
    """
    representative_counts_df = (
        jaccard_components(docs, config, count_links=False)
        .groupBy("doc_id")
        .agg(expr("count_if(doc_id <=> component_id) AS leaders"))
        .where("leaders <> 1")
    )
    duplicate_ids = materialize(
        representative_counts_df, "duplicates", tied="count_if(leaders > 1)"
    )
    deduplicated_df = anti_join_docs(docs, duplicate_ids.read(), {"doc_id": "doc_id"})
    if not duplicate_ids.metrics["tied"]:
        return deduplicated_df
    tied_ids_df = duplicate_ids.read().where("leaders > 1")
    tied_docs_df = docs.join(
        tied_ids_df, docs["doc_id"].eqNullSafe(tied_ids_df["doc_id"]), "left_semi"
    )
    return deduplicated_df.union(tied_docs_df.dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster and link count of every document."""
    return jaccard_components(read_table(spark, data_dir, "documents"))
