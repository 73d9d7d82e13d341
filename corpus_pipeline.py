"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read by the next stage,
so an executor failure only recomputes the current stage and intermediate results can be inspected.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <tables> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fundmill.files.scratch import materialize
from fundmill.llm.corpus import read_table
from fundmill.llm.decontamination import drop_contaminated
from fundmill.llm.near_duplicates import drop_near_duplicates
from fundmill.llm.packing import pack_documents
from fundmill.llm.quality import drop_low_quality
from fundmill.llm.secret_scan import mask_secrets
from fundmill.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive, or an outlier for its language and source.

    Long texts are not truncated, and values equal to a threshold pass. A null language or source forms its own
    group. Duplicate rows are kept or dropped together, extra columns are preserved, and empty input gives empty output.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates.

    Null and empty texts never match other documents, and long texts are not truncated. Null ids sort last, and
    the similarity threshold is inclusive. Extra columns are preserved, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of an item in the ``benchmark`` table, or all of a short item.

    Null and empty texts are kept, and long texts are not truncated. Rows with a null or duplicate id are evaluated
    on their own text. Extra columns are preserved, and empty input gives empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. All rows and columns are preserved, including duplicate rows.

    Null texts, empty texts and texts with no matches are unchanged. Long texts are not truncated,
    overlapping spans are merged into one mask, and empty input gives empty output.
    """
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences of 1,024 tokens.

    A null or empty text becomes a single EOS token, and a long text is split into full windows plus a remainder. Rows
    with a null or duplicate id are each packed. Extra columns are dropped, and empty input gives empty output.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns pass through every stage except the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the placed pieces and their token ids"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
