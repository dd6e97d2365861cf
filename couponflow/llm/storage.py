"""Intermediate tables in the shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from couponflow.session import materialize, output_dir


def stored(df: DataFrame, name: str, row_group_bytes: int | None = None) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back.

    Later reads do not recompute it and survive lost executors. The folder stays until the caller
    clears the shared folder, since results may still read it. Tables whose rows take megabytes need
    ``row_group_bytes``: the size of a row group is otherwise looked at after a hundred rows only.
    """
    options = {} if row_group_bytes is None else {"parquet.block.size": row_group_bytes, "parquet.page.size.row.check.min": 1}
    return materialize(df, output_dir(df.sparkSession, f"corpus/{name}-{uuid4().hex}"), **options)
