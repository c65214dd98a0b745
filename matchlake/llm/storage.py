"""Tables between the steps of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.sources.tables import work_dir

# What holds while a table is written.
_SETTINGS = {
    # Spark removes the shuffle files of a query when it ends, not when the driver next collects garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts go to Python in batches of so many bytes.  By rows alone, a batch of long texts takes
    # hundreds of megabytes beside an executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder, and read back.

    Later steps read the files, so a lost executor repeats no earlier step, and the shuffle
    files of this one aren't kept.  Python functions in ``df`` get their rows in small batches.
    """
    path = work_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in _SETTINGS}
    try:
        for name, value in _SETTINGS.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
