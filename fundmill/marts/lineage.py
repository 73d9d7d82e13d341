"""Lineage from facts back to their source system ids and raw deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundmill.commands import command
from fundmill.files.scratch import materialize
from fundmill.functions.sql import alias_expressions
from fundmill.operators.joins import is_bulk
from fundmill.operators.sieves import BloomFilter, key_hash, split_by_bloom_filters
from fundmill.plans import gold
from fundmill.plans.load import Load
from fundmill.plans.silver import TRANSACTION

_ID = gold.TRANSACTION.keys[0]
_RAW_ID = TRANSACTION.keys[TRANSACTION.key]
_FACT_COLUMNS = (
    _ID,
    "bigint(source_system_key) AS source_system_key",
    "source_system_transaction_type",
)
_RECORD_COLUMNS = {
    **TRANSACTION.source_ids,
    "_bronze_record_id": "_record_id",
    "_source_modified_at": "_ingested_at",
    "_batch_id": "_batch_id",
    "_source_file": "_source_file",
}


@command
def transaction_lineage(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Trace every stored transaction fact to its raw record, and count the deliveries of its id.

    A fact stays linked to its original record, even if silver has since been corrected. If that record
    has been purged, its columns are null. The fact table is loaded first if it does not exist.
    """
    load = Load.between(spark, raw_dir, warehouse_dir)
    if not load.warehouse.has(gold.TRANSACTION.name):
        load.run([gold.TRANSACTION])
    facts = load.warehouse.read_with_archive(gold.TRANSACTION.name)
    records = load.raw.read(TRANSACTION.source).selectExpr(
        *alias_expressions({_ID: _RAW_ID, **_RECORD_COLUMNS})
    )
    fact_count = sum(
        map(load.warehouse.size, load.warehouse.places(gold.TRANSACTION.name))
    )
    return (
        _join_lineage_bulk(facts, records)
        if is_bulk(fact_count)
        else _join_lineage(facts, records)
    )


def _join_lineage(facts: DataFrame, records: DataFrame) -> DataFrame:
    delivery_stats = records.groupBy(_ID).agg(
        expr("count(1) AS delivery_count"),
        expr("min(_source_modified_at) AS first_ingested_at"),
    )
    return (
        facts.join(delivery_stats, _ID, "left")
        .join(records.drop(_ID), "_bronze_record_id", "left")
        .selectExpr(
            *_FACT_COLUMNS, *_RECORD_COLUMNS, "delivery_count", "first_ingested_at"
        )
    )


def _join_lineage_bulk(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Like :func:`_join_lineage`, but only facts whose id may have duplicate records are shuffled twice.

    For all other facts, a single join on id finds the only delivery. That delivery is the fact's source
    record, unless the source record was purged.
    """
    counts = (
        records.selectExpr(f"{key_hash([_ID])} AS key_hash").groupBy("key_hash").count()
    )
    duplicate_filter = BloomFilter(
        [_ID], materialize(counts.where("count > 1").drop("count"), "repeated-ids")
    )
    (candidate_facts, unique_facts), (candidate_records, unique_records) = (
        split_by_bloom_filters(facts, duplicate_filter),
        split_by_bloom_filters(records, duplicate_filter),
    )
    joined = unique_facts.alias("fact").join(
        unique_records.hint("merge").alias("delivery"), _ID, "left"
    )
    is_source_record = "fact._bronze_record_id = delivery._bronze_record_id"
    record_exprs = {
        column: f"if({is_source_record}, delivery.{column}, NULL)"
        for column in _RECORD_COLUMNS
    }
    return joined.selectExpr(
        *_FACT_COLUMNS,
        *alias_expressions(
            record_exprs | {"_bronze_record_id": "fact._bronze_record_id"}
        ),
        f"if(delivery.{_ID} IS NULL, NULL, 1L) AS delivery_count",
        "delivery._source_modified_at AS first_ingested_at",
    ).unionByName(_join_lineage(candidate_facts, candidate_records))
