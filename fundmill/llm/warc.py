"""Write pages to WARC archives, and read archives in parallel using boundary-chain verification.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only emits candidates, each pointing to its successor. The real records are exactly those reachable
from the start of the file. Pointer jumping finds them in a logarithmic number of steps: first
within each split, then across splits in Spark. Payloads are never shuffled.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize, new_scratch_dir
from fundmill.functions.sql import literal
from fundmill.llm.batches import map_rows
from fundmill.llm.corpus import read_table
from fundmill.llm.warc_records import open_archive, extract_payload
from fundmill.operators.joins import skew_join
from fundmill.session import get_shuffle_partitions

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _hex_to_base32(sha1_hex: str) -> str:
    """Return SQL that converts a hex SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    chunk_exprs = ", ".join(
        f"lpad(conv(substr({sha1_hex}, {pos}, 10), 16, 32), 8, '0')"
        for pos in (1, 11, 21, 31)
    )
    return f"translate(concat({chunk_exprs}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _record_id(page_id: str) -> str:
    """Return SQL for a name-based UUID, so a revisit can derive its response's id and task retries write the same ids."""
    digest = f"md5(concat_ws(':', sha1, {page_id}))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def write_warc(
    pages: DataFrame, output_dir: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC 1.1 record per row (``page_id``, ``url``, ``html``) to files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest id is stored as a
    ``response``, and its duplicates become ``revisit`` records that refer to it. Spark's own writer commits
    the files, so a failed task leaves no partial output.

    Null HTML becomes an empty payload, and long HTML is never split or truncated. A null URL becomes
    ``about:blank``; line breaks in a URL are percent-encoded. Null ids sort last. Rows tied for the lowest id
    are all responses. Other columns are ignored, and empty input produces an archive with no records.
    """
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS payload"
    ).selectExpr("*", "sha1(payload) AS sha1")
    duplicates = (
        hashed.where(f"octet_length(payload) >= {min_revisit_bytes}")
        .groupBy("sha1")
        .agg(expr("min(page_id) AS first_page"), expr("count(1) AS times"))
        .where("times > 1")
    )
    records = (
        skew_join(
            hashed,
            materialize(duplicates, "payloads").join_side(row_bytes=96),
            "sha1",
            "left",
        )
        .selectExpr(
            "*", "first_page IS NOT NULL AND NOT page_id <=> first_page AS revisit"
        )
        .selectExpr(
            "*", f"concat({literal(_HTTP_HEADER)}, if(revisit, '', payload)) AS block"
        )
    )
    fields = {
        "WARC-Type": "if(revisit, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": literal(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')",
        "WARC-Payload-Digest": f"concat('sha1:', {_hex_to_base32('sha1')})",
        "WARC-Profile": f"CASE WHEN revisit THEN {literal(_REVISIT_PROFILE)} END",
        "WARC-Refers-To": f"CASE WHEN revisit THEN {_record_id('first_page')} END",
        "Page-ID": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(block)",
    }
    header = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    records.selectExpr(
        rf"concat_ws('\r\n', 'WARC/1.1', {header}, '', block)"
    ).write.text(output_dir, lineSep="\r\n\r\n")


def _find_candidates(splits: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each split's candidate records, with the ``exit`` offset at which their chain leaves the split or breaks."""
    for file, start, end in splits:
        with open_archive(file, start, end) as archive:
            offsets, successors = (
                np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T
            )
        next_indices = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
        pointers = np.where(
            offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        for candidate in zip(
            offsets.tolist(),
            successors.tolist(),
            successors[pointers].tolist(),
            strict=True,
        ):
            yield file, *candidate


def _resolve_split_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return the ``offset`` at which the record chain from the start of each ``file`` enters each split."""
    reachable = files.selectExpr("file", "0L AS offset")
    entries = reachable.union(candidates.select("file", "exit")).distinct()
    pointers = candidates.select("file", "offset", "exit").join(
        entries, ["file", "offset"], "left_semi"
    )
    # Invariant: before step k, each pointer spans 2^k splits and the first 2^k entry offsets of each file are known.
    for _ in range((max_splits - 1).bit_length()):
        pointers = materialize(pointers, "pointers").read()
        newly_reachable = reachable.join(pointers, ["file", "offset"]).select(
            "file", "exit"
        )
        reachable = materialize(reachable.union(newly_reachable), "reached").read()
        next_hop = pointers.selectExpr("file", "offset AS exit", "exit AS further")
        pointers = pointers.join(next_hop, ["file", "exit"]).selectExpr(
            "file", "offset", "further AS exit"
        )
    return reachable


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the archives at ``path``, which may be uncompressed or gzipped per record.

    Each row has the record's ``file`` and ``offset``, its ``fields`` keyed by lowercase name, and its ``payload``
    with any HTTP header removed. Record-like content inside a payload stays part of that payload. A corrupt
    file fails the job unless ``strict`` is false, in which case the records before the corruption are returned.

    Tasks read byte ranges through Arrow, which supports shared file systems, HDFS, S3 and GCS.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file", "length")
    )
    split_counts = listing.where("length > 0").selectExpr(
        "*", f"ceil(length / {split_bytes}) AS splits"
    )
    files = materialize(
        split_counts, "archives", splits="sum(splits)", most="max(splits)"
    )
    num_partitions = min(files.metrics["splits"] or 1, get_shuffle_partitions(spark))

    splits = files.read().selectExpr(
        "file", f"explode(sequence(0L, length - 1, {split_bytes})) AS start"
    )
    splits = splits.repartition(num_partitions).selectExpr(
        "*", f"start + {split_bytes} AS end"
    )
    candidates = map_rows(
        splits, _find_candidates, "file string, offset long, successor long, exit long"
    )
    entries = _resolve_split_offsets(
        files.read(),
        materialize(candidates, "candidates").read(),
        files.metrics["most"] or 1,
    )

    def read_records(rows: Iterable[tuple]) -> Iterator[tuple]:
        for file, end, entry_offset in rows:
            with open_archive(file, entry_offset, end) as archive:
                for offset, fields, block in archive.records(entry_offset):
                    if fields:
                        yield file, offset, fields, extract_payload(fields, block)
                    elif strict:
                        raise ValueError(f"{file} is damaged at byte {offset}")

    split_end = expr(f"(offset DIV {split_bytes} + 1) * {split_bytes} AS end")
    first_entries = (
        entries.groupBy("file", split_end).min("offset").repartition(num_partitions)
    )
    return map_rows(
        first_entries,
        read_records,
        "file string, offset long, fields map<string, string>, payload binary",
    )


def build_archive_index(records: DataFrame) -> DataFrame:
    """Return the page id, payload size, payload digest and type of each record written by :func:`write_warc`.

    Size and digest are computed from the stored bytes. A revisit inherits both from its response, and has the
    response's page id in ``refers_to``; all three are null if the response is missing from ``records``.
    """
    metadata = records.selectExpr(
        "bigint(fields['page-id']) AS page_id",
        "fields['warc-type'] AS record_type",
        "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS stored_in",
        "bigint(length(payload)) AS payload_bytes",
        "unhex(sha1(payload)) AS sha1",
    )
    metadata = materialize(metadata, "records").read()
    responses = metadata.where("record_type = 'response'")
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "stored_in"
    )
    originals = responses.selectExpr(
        "stored_in", "payload_bytes", "sha1", "page_id AS refers_to"
    )
    return (
        skew_join(
            revisits, originals.dropDuplicates(["stored_in"]), "stored_in", "left"
        )
        .unionByName(responses, allowMissingColumns=True)
        .selectExpr(
            "page_id",
            "payload_bytes",
            f"{_hex_to_base32('hex(sha1)')} AS payload_digest",
            "record_type",
            "refers_to",
        )
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, by default to a scratch directory, then read the archives back and return their index."""
    archive_dir = archive_dir or new_scratch_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return build_archive_index(read_warc(spark, archive_dir))
