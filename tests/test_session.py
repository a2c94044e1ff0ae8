"""Files that written tables leave behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from stackwise.session import DROP_SHUFFLES_CONF, checkpointed


def _shuffles(spark) -> set[str]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    names = [path.rsplit("/", 1)[-1] for path in files.splitlines()]
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    before, setting = _shuffles(spark), spark.conf.get(DROP_SHUFFLES_CONF)
    counts = checkpointed(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):
        if _shuffles(spark) <= before:
            break
        time.sleep(0.1)
    assert _shuffles(spark) <= before
    assert spark.conf.get(DROP_SHUFFLES_CONF) == setting
    assert sorted(r["count"] for r in counts.collect()) == [142, 143, 143, 143, 143, 143, 143]
