"""Train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions import salted_bucket


def keyed_split(
    df: DataFrame,
    key: str,
    seed: int = 42,
    test_share_percent: int = 20,
    bucket_out: str = "bucket",
    split_out: str = "split",
) -> DataFrame:
    """Split rows repeatably by a salted hash of ``key``.

    ``bucket = md5_hash32('<seed>:<key>') mod 100``; ``split`` is 'test' when
    ``bucket >= 100 - test_share_percent``, else 'train'. The split is a projection:
    no shuffle, and the result depends only on the key.
    """
    bucket = salted_bucket(str(seed), key, 100)
    return df.withColumn(bucket_out, bucket).withColumn(
        split_out,
        F.when(F.col(bucket_out) >= 100 - test_share_percent, F.lit("test")).otherwise(F.lit("train")),
    )


def kfold_assignment(df: DataFrame, key: str, folds: int = 3, salt: str = "fold", out: str = "fold") -> DataFrame:
    """Assign each row a fold ``md5_hash32('<salt>:<key>') mod folds``."""
    return df.withColumn(out, salted_bucket(salt, key, folds))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 labels: Sequence[str] = ("train", "test"), out: str = "split") -> DataFrame:
    """Unkeyed random split: each row independently lands in a part with the given
    probabilities, like ``randomSplit`` but as one labelled column so no row can be
    lost or doubled between parts. Which rows go where changes with partitioning."""
    total = float(sum(weights))
    u = F.col("__u")
    expr = None
    bound = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        bound += w / total
        expr = (F.when(u < bound, F.lit(label)) if expr is None else expr.when(u < bound, F.lit(label)))
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    # The draw is stored once per row so every comparison sees the same number.
    return df.withColumn("__u", F.rand(seed)).withColumn(out, expr).drop("__u")
