"""Feature vectors and z-score standardization, for one table or per group.

A fitted scaler holds, per group, the row count, the mean and the sample
standard deviation (divisor n - 1) of every feature. Scaling maps x to
(x - mean) / sd, and to 0 where sd is 0 (a constant feature or a single row).
Statistics come from one aggregate pass with partial aggregation, so a large
group never gathers in one task. For a single table the statistics are small
literals in the scaling expression; per group they are joined on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.missing import all_present
from anemo.functions.vectors import assemble
from anemo.session import broadcast_if_small, materialize


class EmptyInputError(ValueError):
    """Statistics were asked of a table without rows."""


def assemble_features(
    df: DataFrame,
    names: Sequence[str],
    *,
    keep: Sequence[str] = (),
    out: str = "features",
    drop_incomplete: bool = True,
) -> DataFrame:
    """`keep` columns plus `out`, the `names` columns packed in order as doubles.

    Rows with a null or NaN among `names` are dropped, since a missing value
    cannot enter a vector; pass `drop_incomplete=False` when that is already done.
    """
    rows = df.where(all_present(df, names)) if drop_incomplete else df
    return rows.select(*keep, assemble(names).alias(out))


def _z(x: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((x - mean) / sd)


@dataclass(frozen=True)
class ScalerModel:
    """Per-group feature statistics; `stats` has keys, n, mean and stddev arrays."""

    stats: DataFrame
    keys: tuple[str, ...]
    names: tuple[str, ...]
    means: tuple[float, ...] | None = None
    stddevs: tuple[float, ...] | None = None

    @property
    def dim(self) -> int:
        return len(self.names)

    def transform(self, df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
        """Replace `features` by its z-scores (as `out`), other columns kept."""
        others = [c for c in df.columns if c not in (features, out)]
        f = F.col(features)
        if not self.keys:
            zs = []
            for i, (m, s) in enumerate(zip(self.means, self.stddevs)):
                zs.append(F.lit(0.0) if s == 0 else (F.get(f, i) - F.lit(m)) / F.lit(s))
            return df.select(*others, F.array(*zs).alias(out))
        stats = broadcast_if_small(self.stats, row_bytes=16 * self.dim + 64)
        joined = df.join(stats, list(self.keys), "inner")
        zs = [
            _z(F.get(f, i), F.get(F.col("_mean"), i), F.get(F.col("_stddev"), i))
            for i in range(self.dim)
        ]
        return joined.select(*others, F.array(*zs).alias(out))

    def long_stats(self) -> DataFrame:
        """One row per group and feature: keys, feature, n, mean, stddev."""
        names = F.array(*[F.lit(n) for n in self.names])
        rows = self.stats.select(
            *self.keys,
            "_n",
            F.explode(
                F.arrays_zip(names.alias("feature"), F.col("_mean").alias("mean"), F.col("_stddev").alias("stddev"))
            ).alias("_s"),
        )
        return rows.select(
            *self.keys,
            F.col("_s.feature").alias("feature"),
            F.col("_n").alias("n"),
            F.col("_s.mean").alias("mean"),
            F.col("_s.stddev").alias("stddev"),
        )


def fit_scaler(
    df: DataFrame,
    names: Sequence[str],
    *,
    features: str = "features",
    keys: Sequence[str] = (),
    allow_empty: bool = False,
) -> ScalerModel:
    """Fit means and sample standard deviations of the `features` array.

    `names` labels the array positions. Without `keys` the statistics cover the
    whole table; an empty table raises `EmptyInputError` unless `allow_empty`.
    """
    keys = tuple(keys)
    names = tuple(names)
    f = F.col(features)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs.append(F.array(*[F.avg(F.get(f, i)) for i in range(len(names))]).alias("_mean"))
    aggs.append(
        F.array(*[F.coalesce(F.stddev_samp(F.get(f, i)), F.lit(0.0)) for i in range(len(names))]).alias("_stddev")
    )
    if keys:
        stats = materialize(df.groupBy(*keys).agg(*aggs))
        return ScalerModel(stats, keys, names)
    row = df.agg(*aggs).first()
    if row["_n"] == 0:
        if not allow_empty:
            raise EmptyInputError("no rows to fit feature statistics on")
        means = tuple(0.0 for _ in names)
        sds = tuple(0.0 for _ in names)
    else:
        means = tuple(float(v) for v in row["_mean"])
        sds = tuple(float(v) for v in row["_stddev"])
    schema = T.StructType(
        [
            T.StructField("_n", T.LongType()),
            T.StructField("_mean", T.ArrayType(T.DoubleType())),
            T.StructField("_stddev", T.ArrayType(T.DoubleType())),
        ]
    )
    stats = df.sparkSession.createDataFrame([(int(row["_n"]), list(means), list(sds))], schema)
    return ScalerModel(stats, keys, names, means, sds)


def standardize(
    df: DataFrame,
    names: Sequence[str],
    *,
    features: str = "features",
    keys: Sequence[str] = (),
    allow_empty: bool = False,
) -> tuple[DataFrame, ScalerModel]:
    """Fit on `df` and return (scaled rows, scaler)."""
    model = fit_scaler(df, names, features=features, keys=keys, allow_empty=allow_empty)
    return model.transform(df, features), model
