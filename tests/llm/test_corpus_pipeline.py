import random
import re

import pytest

import corpus_pipeline
from fundmill.files.scratch import materialize
from fundmill.llm.packing import pack_documents
from fundmill.llm.quality import compute_quality_metrics
from fundmill.llm.secret_scan import mask_secrets
from fundmill.llm.url_filter import UrlModel, classify_urls
from tests.comparing import values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(frame, tmp_path):
    benchmark_text = " ".join(prose(random.Random(18), 30))
    frame("item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path), benchmark_text


def test_each_stage_processes_previous_stage_output(spark, frame, folder):
    (path, benchmark_text), rng = folder, random.Random(19)
    clean_texts = [" ".join(prose(rng, 300)) for _ in range(23)]
    # The password is a dummy test value.
    texts = {
        **dict(enumerate(clean_texts[:20])),
        **dict(enumerate(EDGE_CASE_TEXTS, start=20)),
        30: clean_texts[20].replace(" ", " | "),
        31: clean_texts[0].upper(),
        32: f"{clean_texts[1]} with more",
        33: f"{clean_texts[21]} {benchmark_text}",
        34: f"{clean_texts[22]} password=not-a-real-one",
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), (19, clean_texts[19])]
    ]
    docs = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, rows),
        "kept",
        "component_id",
        "item_id",
        "spans",
        "start",
    )

    docs.write.parquet(f"{path}/documents.parquet")
    retained_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, path), name).read()
        assert docs.dtypes == input_dtypes and values(docs, "doc_id")[:20] == list(
            range(20)
        )
        retained_ids[name] = values(docs, "doc_id")[20:]
    assert list(retained_ids.values()) == [[19, 31, 32, 33, 34], [33, 34], [34], [34]]

    expected = [*enumerate(clean_texts[:20]), (34, f"{clean_texts[22]} [SECRET]")]
    assert values(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]
    assert values(corpus_pipeline.run(spark, path)) == values(
        pack_documents(frame(DOCS_SCHEMA, expected))
    )


def test_empty_table(spark, frame, folder):
    frame(DOCUMENTS_SCHEMA, []).write.parquet(f"{folder[0]}/documents.parquet")
    assert values(corpus_pipeline.run(spark, folder[0])) == []


def test_sql_scans_use_no_python_udfs_or_shuffles(spark, tables_dir, capsys):
    docs, pages = (
        spark.read.parquet(f"{tables_dir}/{name}.parquet")
        for name in ("documents", "pages")
    )
    for df in (
        compute_quality_metrics(docs),
        mask_secrets(docs),
        classify_urls(pages, [], UrlModel([0.0, 0.0])),
    ):
        df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
