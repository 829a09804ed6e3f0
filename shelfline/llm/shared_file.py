"""A file that the driver makes and every executor opens."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from shelfline.session import checkpoint_dir


def share(spark: SparkSession, name: str, content: bytes) -> str:
    """Store `content` in the shared checkpoint folder and have Spark fetch it to each executor.

    Returns the name under which a task finds it with `SparkFiles.get`.
    """
    name = f"{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name
