"""Group related WARC records into captures, even when they span multiple archive files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.relational import join_lookup, store
from quoteloom.llm.tables import drop_null_keys

MAIN_RECORD_TYPES = ("response", "revisit", "resource")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Resolve the ``capture_id`` of each request or metadata record linked to a main record.

    Links are followed in both directions, because crawlers differ in which record references the
    other, and for up to two hops, because metadata may reference only the request.
    """
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    is_main = F.col("record_type").isin(*MAIN_RECORD_TYPES)
    main_records = records.where(is_main).selectExpr(
        "record_id AS other", "record_id AS capture_id"
    )

    def propagate_ids(assigned: DataFrame) -> DataFrame:
        neighbors = edges.join(assigned.toDF("other", "capture_id"), "other")
        return neighbors.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )

    first_hop = store(propagate_ids(main_records), "memberships")
    return first_hop.unionByName(
        propagate_ids(first_hop).join(first_hop, "record_id", "left_anti")
    )


def _group_by_capture(records: DataFrame, capture_id: Column) -> DataFrame:
    def collect_by_type(*types: str) -> Column:
        return F.collect_list(
            F.when(F.col("record.record_type").isin(*types), F.col("record"))
        )

    def deduplicate_and_sort(col_name: str) -> Column:
        collected = F.col(col_name)
        ids = F.col(f"{col_name}.record_id")
        sorted_ids = F.sort_array(F.array_distinct(ids))
        sorted_records = F.transform(
            sorted_ids,
            lambda record_id: collected[F.array_position(ids, record_id) - 1],
        )
        return (
            F.when(F.size(collected) > 1, sorted_records)
            .otherwise(collected)
            .alias(col_name)
        )

    return (
        records.groupBy(capture_id.alias("capture_id"))
        .agg(
            F.get(collect_by_type(*MAIN_RECORD_TYPES), 0).alias("response"),
            collect_by_type("request").alias("requests"),
            collect_by_type("metadata").alias("metadata"),
        )
        .select(
            "capture_id",
            "response",
            *map(deduplicate_and_sort, ("requests", "metadata")),
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``response`` is a response, revisit or resource record and provides the capture ID. ``requests``
    and ``metadata`` are arrays of the records linked to it by ``WARC-Concurrent-To``, sorted by ID.
    A record linked to several responses is assigned to the one it references if there is exactly
    one, and otherwise to the lowest ID. An orphan record forms its own capture with a null response.

    Records are deduplicated by ID. Those with a null ID or of another type, such as warcinfo, are
    dropped. All input columns are preserved in the record structs. Empty input returns an empty
    DataFrame.
    """
    record_type = F.col("record_type")
    records = drop_null_keys(records, "record_id").where(
        record_type.isin(*MAIN_RECORD_TYPES, "request", "metadata")
    )
    has_single_reference = ~record_type.isin(*MAIN_RECORD_TYPES) & (
        F.size("concurrent_to") == 1
    )
    group_key = F.when(has_single_reference, F.col("concurrent_to")[0]).otherwise(
        F.col("record_id")
    )
    captures = store(
        _group_by_capture(records.withColumn("record", F.struct("*")), group_key),
        "captures",
    )

    # Fast path: if every record references its response directly, a single shuffle is enough.
    if captures.where("response.record_id IS NULL").isEmpty():
        return captures
    records = captures.selectExpr(
        "response.record_id AS settled",
        "explode(array_compact(concat(array(response), requests, metadata))) AS record",
    ).withColumn("record_id", F.col("record.record_id"))
    linked = records.join(
        _resolve_capture_ids(records.select("record.*")), "record_id", "left"
    )
    return _group_by_capture(linked, F.coalesce("settled", "capture_id", "record_id"))


def resolve_archived_pages(captures: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, full payload size and digest, and ``record_type``.

    A revisit takes its size and digest from the original response, and ``refers_to`` holds that
    response's page ID. All three are null if the original is missing from ``captures``.
    """
    page_ids = F.transform(
        "metadata", lambda record: F.get(record["fields"]["page-id"], 0)
    )
    pages = captures.where("response IS NOT NULL").select(
        F.get(F.array_compact(page_ids), 0).try_cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        "response.refers_to",
        "capture_id",
    )
    pages = store(pages, "pages")
    originals = pages.selectExpr(
        "capture_id AS refers_to",
        "struct(page_id, payload_bytes, payload_digest) AS original",
    ).join(pages.select("refers_to").distinct(), "refers_to")
    return join_lookup(
        pages, originals, "refers_to", how="left", salt_by="capture_id"
    ).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )
