"""Tests for correctness under executor loss, empty tables and non-default session configuration."""

import pytest
from tests.support import LARGE_SCALE_CONF, assert_tables_equal, run_sql, settings
from twinrank.queries import ingest, ingest_sql


def test_row_ids_survive_executor_loss(spark, awkward):
    with settings(spark, LARGE_SCALE_CONF):
        numbered_df = ingest.assign_row_id(spark, awkward)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        assert_tables_equal(numbered_df, run_sql(ingest_sql.ASSIGN_ROW_ID, awkward))
