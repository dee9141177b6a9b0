"""Steps of long jobs clean up after themselves."""

import time

from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.sources.storage import FREE_SHUFFLES, checkpointed_step


def _shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "/shuffle_" in name}


def test_steps_leave_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = checkpointed_step(spark, spark.range(1000).groupBy((F.col("id") % 7).alias("a")).count())
    assert {r.a: r["count"] for r in counts.collect()} == {i: 143 if i < 6 else 142 for i in range(7)}
    connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long"))
    for _ in range(50):  # files are removed in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(FREE_SHUFFLES) == setting
