from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tickerloom.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    materialize_with_metrics,
    scratch_tables,
)


def test_overlapping_scratch_contexts_restore_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    first = scratch_tables(spark, "first")
    second = scratch_tables(spark, "second")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting == "false"


def test_sort_sampling_does_not_double_count_metrics(spark):
    df, metrics = materialize_with_metrics(
        spark.range(1000).orderBy(desc("id")), F.sum("id").alias("total")
    )
    assert metrics == {"rows": df.count(), "total": 499_500}
