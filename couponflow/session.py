"""Session settings and the shared output folder.

Output and checkpoint data go under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster).  The library
never picks a machine-local folder by itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the adaptive-execution options the jobs are designed for."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of one job over one input folder.

    A rerun over the same input replaces (or, for streams, resumes) what it
    wrote there; a different input gets its own folder.
    """
    base = f"{shared_dir(spark)}/couponflow/{job}"
    if source is None:
        return base
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/couponflow/_checkpoints")


def materialize(df, path: str, **options):
    """Write ``df`` as Parquet to ``path`` (in the shared folder) and read it back.

    Cuts the lineage: later reads neither recompute the plan nor depend on
    executors that may be lost.  Faster than ``checkpoint()``, which runs the
    plan twice unless it is cached.
    """
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def pin(df):
    """Compute ``df`` once and keep it in reliable checkpoint storage.

    For plans that read one result twice and must see the very same rows
    both times (for example partition ids after a range partitioning): a
    lost executor then re-reads the checkpoint instead of recomputing
    something slightly different.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    pinned = cached.checkpoint(eager=True)
    cached.unpersist()
    return pinned
