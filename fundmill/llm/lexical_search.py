"""Exact BM25 search of a corpus for a set of queries, such as the items of a benchmark.

Each task builds inverted index shards from its own partition, so neither texts nor postings
are shuffled. Corpus statistics are aggregated over all shards. Queries then run against the shards in
blocks of bounded size, each task keeps a top-k list per query (:mod:`fundmill.llm.mask_search`), and
Spark merges those lists. Scores are integers, so they do not depend on how the corpus is partitioned.

For a large index of S shards, a pilot sample of about sqrt(S) shards is searched first. Its k-th best score is a
lower bound on the final k-th best score. All tasks use it as their initial threshold, so they score few masks and
emit O(k sqrt(S)) hits per query in total instead of k each. The choice of sample does not affect the result.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.files.segment import Segment, read_parquet_paths
from fundmill.functions.sql import to_ddl
from fundmill.llm.batches import map_batches
from fundmill.llm.corpus import read_table
from fundmill.llm.mask_search import IndexShard, TopKResults
from fundmill.llm.terms import LETTERS_AND_DIGITS, iter_chunks
from fundmill.llm.words import ranges
from fundmill.operators.dedup import top_n_per_key
from fundmill.operators.joins import skew_join

# A document's index within its shard must fit in 16 bits.
_SHARD_BYTES, _SHARD_DOCUMENTS = 16 << 20, 1 << 13
_SHARD_SCHEMA = "doc_ids array<long>, sizes array<long>, terms array<string>, holders array<int>, places binary, counts binary"
_HIT_COLUMNS = {"query": "long", "doc_id": "long", "score": "long"}
# With fewer shards, computing score lower bounds costs more than it saves.
_MIN_SHARDS_FOR_FLOORS = 256


@dataclass(frozen=True)
class RankingConfig:
    """Settings for retrieving the ``top`` documents by BM25, with k1 in tenths and b in percent.

    A query block ends once it reaches ``block_terms`` terms. This bounds task memory and does not affect results.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_terms: int = 100_000

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1 not negative, and b from 0 to 100"
            )

    def gains(
        self, counts: np.ndarray, sizes: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return unweighted BM25 term scores for term frequencies ``counts`` and document lengths ``sizes``."""
        length_norms = (
            100 - self.b_percent + self.b_percent * sizes * documents // total_terms
        )
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_norms)


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _SHARD_BYTES, _SHARD_DOCUMENTS):
        postings = LETTERS_AND_DIGITS.postings(chunk["text"])
        list_fields = {
            "doc_ids": chunk["doc_id"].combine_chunks(),
            "sizes": postings.sizes,
            "terms": postings.terms,
            "holders": postings.holders.astype(np.int32),
        }
        term_freqs = postings.counts.astype(
            np.min_scalar_type(postings.counts.max(initial=0))
        )
        binary_fields = {"places": postings.places.astype("<u2"), "counts": term_freqs}
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_fields.items()
        }
        yield pa.record_batch(
            columns
            | {
                name: pa.array([values.tobytes()])
                for name, values in binary_fields.items()
            }
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index from ``doc_id`` and ``text``, with one row per shard. It can be persisted and reused.

    The union of two indexes is the index of both corpora. See :func:`rank_documents` for edge cases.
    """
    return docs.selectExpr("bigint(doc_id)", "text").mapInArrow(
        _build_shards, _SHARD_SCHEMA
    )


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, documents: int
) -> DataFrame:
    """Return each ``query`` with its ``terms`` of positive IDF, weighted by IDF times query term frequency."""
    query_terms = queries.selectExpr(
        "query", f"explode({LETTERS_AND_DIGITS.in_sql('text')}) AS term"
    )
    query_terms = materialize(
        query_terms.groupBy("query", "term").agg(expr("count(1) AS repeats")),
        "query-terms",
    ).read()
    index_terms = index.selectExpr(
        "inline(arrays_zip(terms, holders)) AS (term, holders)"
    )
    idf_expr = expr(
        f"floor(1000 * ln({2 * documents + 2}D / (2 * sum(holders) + 1))) AS weight"
    )
    idf_weights = (
        skew_join(index_terms, query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(idf_expr)
        .where("weight > 0")
    )
    terms_expr = expr("collect_list(struct(term, weight * repeats AS weight)) AS terms")
    return skew_join(query_terms, idf_weights, "term").groupBy("query").agg(terms_expr)


def _blocks(weighted_queries: DataFrame, block_terms: int) -> Iterator[list[Row]]:
    block, num_terms = [], 0
    for query in weighted_queries.toLocalIterator():
        block.append(query)
        if (num_terms := num_terms + len(query.terms)) >= block_terms:
            yield block
            block, num_terms = [], 0
    if block:
        yield block


def _opened(
    shard_row: pa.RecordBatch,
    vocabulary: pa.Array,
    ranking: RankingConfig,
    corpus: tuple[int, int],
) -> tuple[IndexShard, np.ndarray]:
    """Load a shard filtered to ``vocabulary``, with each vocabulary term's id in that shard (-1 if absent)."""
    doc_ids, doc_lengths, terms, doc_freqs = (
        shard_row[name].flatten() for name in ("doc_ids", "sizes", "terms", "holders")
    )
    vocab_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    doc_freqs = doc_freqs.to_numpy().astype(np.int64)
    matched = (vocab_ids >= 0).nonzero()[0]
    posting_indices = ranges(
        (doc_freqs.cumsum() - doc_freqs)[matched], doc_freqs[matched]
    )
    doc_buffer, freq_buffer = (
        shard_row[name][0].as_buffer() for name in ("places", "counts")
    )
    doc_indices = np.frombuffer(doc_buffer, "<u2")[posting_indices]
    term_freqs = np.frombuffer(
        freq_buffer, f"<u{freq_buffer.size // max(doc_freqs.sum(), 1) or 1}"
    )[posting_indices].astype(np.int64)

    shard_term_ids = np.full(len(vocabulary), -1)
    shard_term_ids[vocab_ids[matched]] = np.arange(len(matched))
    doc_keys = np.column_stack(
        [
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            doc_ids.fill_null(0).to_numpy(),
        ]
    )
    return (
        IndexShard(
            doc_keys,
            doc_freqs[matched],
            doc_indices,
            ranking.gains(term_freqs, doc_lengths.to_numpy()[doc_indices], *corpus),
        ),
        shard_term_ids,
    )


def _search_block(
    index: DataFrame,
    block: list[Row],
    ranking: RankingConfig,
    corpus: tuple[int, int],
    min_scores: Mapping[int, int],
) -> Segment:
    """Materialize the ranked hits for a block of queries, skipping scores below each query's ``min_scores`` entry."""
    encoded_terms = pa.array(
        [entry.term for query in block for entry in query.terms]
    ).dictionary_encode()
    vocab_ids = np.split(
        encoded_terms.indices.to_numpy(),
        np.cumsum([len(query.terms) for query in block])[:-1],
    )
    query_weights = [
        (query.query, np.array([entry.weight for entry in query.terms]))
        for query in block
    ]
    broadcast_block = index.sparkSession.sparkContext.broadcast(
        (encoded_terms.dictionary, vocab_ids, query_weights, min_scores)
    )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        vocabulary, query_vocab_ids, queries, min_score_by_query = broadcast_block.value
        results = {
            query: TopKResults(ranking.top, min_score_by_query.get(query, 1))
            for query, _ in queries
        }
        for shard_row in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            shard, shard_term_ids = _opened(shard_row, vocabulary, ranking, corpus)
            for (query, weights), term_ids in zip(
                queries, map(shard_term_ids.take, query_vocab_ids), strict=True
            ):
                shard.search(
                    term_ids[term_ids >= 0], weights[term_ids >= 0], results[query]
                )
        for query, top_k in results.items():
            yield from (
                (query, None if is_null else doc_id, score)
                for score, is_null, doc_id in top_k.entries.tolist()
            )

    hits = map_batches(index, search_shards, to_ddl(_HIT_COLUMNS))
    ranked_hits = materialize(
        top_n_per_key(
            hits, ["query"], "score DESC, doc_id NULLS LAST", ranking.top, "rank"
        ),
        "hits",
    )
    broadcast_block.destroy()
    return ranked_hits


def _floors(
    pilot: Segment, block: list[Row], ranking: RankingConfig, corpus: tuple[int, int]
) -> dict[int, int]:
    """Return the k-th best score in the pilot sample for each query that has at least k hits there."""
    hits = _search_block(pilot.read(), block, ranking, corpus, {}).read()
    return dict(hits.where(f"rank = {ranking.top}").select("query", "score").collect())


def search(
    index: DataFrame, queries: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Like :func:`rank_documents`, but search an index from :func:`build_index`. The index is read more than once."""
    doc_lengths = index.selectExpr("posexplode(sizes) AS (place, n)")
    num_shards, num_docs, total_terms = doc_lengths.selectExpr(
        "count_if(place = 0)", "count_if(n > 0)", "sum(n)"
    ).first()
    pilot = (
        materialize(index.sample(num_shards**-0.5, seed=0), "pilot")
        if num_shards >= _MIN_SHARDS_FOR_FLOORS
        else None
    )
    keyed_queries = (
        queries.select("item_id", "text")
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS query")
    )
    keyed_queries = materialize(keyed_queries, "queries").read()
    corpus_stats = (num_docs, total_terms)
    hit_paths = []
    for block in _blocks(
        _weight_query_terms(index, keyed_queries, num_docs), ranking.block_terms
    ):
        min_scores = _floors(pilot, block, ranking, corpus_stats) if pilot else {}
        hit_paths += _search_block(
            index, block, ranking, corpus_stats, min_scores
        ).folders
    hits = read_parquet_paths(
        index.sparkSession, _HIT_COLUMNS | {"rank": "int"}, hit_paths
    )
    return hits.join(keyed_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def rank_documents(
    docs: DataFrame, queries: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top positive-scoring documents per query (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Given N
    documents that contain terms, a term with document frequency df has IDF weight
    floor(1000 ln((2N + 2) / (2df + 1))), which is multiplied by its frequency in the query.

    For both documents and queries, null and empty texts have no terms and long texts are not truncated.
    Ties are broken by id, nulls last. Duplicate documents are ranked individually. Duplicate queries are
    deduplicated, while queries that share only an id, including null, are ranked separately. Other columns
    are ignored, and no rows are returned if either input is empty.
    """
    return search(materialize(build_index(docs), "index").read(), queries, ranking)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
