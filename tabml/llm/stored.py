"""Results written once to the shared work folder, so that later steps neither repeat
their work nor depend on the executors that did it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tabml.session import new_output_dir

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(rows: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``rows`` as Parquet into a fresh folder of the work folder and read them from there.

    Inside a block of :func:`passing_tables` the table lasts as long as the block, unless
    ``keep`` is set.
    """
    spark = rows.sparkSession
    path = new_output_dir(spark, name)
    made = _passing.get()
    if made is not None and not keep:
        made.append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes in this block when it ends.

    What is made from them must be written before that, with ``keep`` set.
    """
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
