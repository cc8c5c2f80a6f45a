from pathlib import Path
from urllib.parse import urlparse

from quoteloom.llm.relational import (
    join_lookup,
    bounded_sample,
    store,
    materialize_result,
)
from tests.llm.corpora import collect_tuples


def test_skewed_join_key_is_salted_when_lookup_is_not_broadcast(
    spark, without_broadcasts
):
    skewed_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "key", how="left", salt_by="doc_id")
    assert set(joined_df.collect()) == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "salt" in plan


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        collect_tuples(
            bounded_sample(
                spark.range(5000, numPartitions=n_partitions).toDF("doc_id"), 40
            )
        )
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_materialize_result_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        step_df = store(spark.range(5), "step")
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in step_df.inputFiles()
        )
        return step_df.where("id > 2")

    assert collect_tuples(materialize_result(spark, build, "result")) == [(3,), (4,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
