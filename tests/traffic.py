"""Collect shuffle and output metrics for Spark operations.

Automatic broadcast joins are disabled by default so small test tables are planned like large ones.
"""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tests.rows import settings


@contextmanager
def traffic(
    spark: SparkSession, folder: Path, broadcast_bytes: int = -1
) -> Iterator[Counter]:
    """Count the records ``shuffled`` and ``written`` inside the ``with`` block.

    The yielded counter is populated on exit from a Spark event log written to ``folder``.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid4().hex}"
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    metrics = Counter()
    sc.listenerBus().waitUntilEmpty(120_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes)}
        ):
            yield metrics
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as events:
        for task_metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in events)
        ):
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
