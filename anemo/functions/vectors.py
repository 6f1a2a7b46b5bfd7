"""Vector expressions over `array<double>` columns.

Dimensions are known when the plan is built, so sums and distances are
unrolled into plain arithmetic that stays inside whole-stage code generation.
Very wide center sets switch to array functions, so the generated code stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many unrolled distance terms (centers x dimensions) the nearest
# center is found with array functions instead.
MAX_UNROLLED_TERMS = 256


def assemble(names: Sequence[str]) -> Column:
    """Pack columns, in order, into one `array<double>`; integers widen exactly."""
    return F.array(*[F.col(n).cast("double") for n in names])


def squared_distance(a: Column, b: Column, dim: int) -> Column:
    """Sum over i < dim of (a[i] - b[i])^2, added in index order."""
    total = None
    for i in range(dim):
        d = F.get(a, i) - F.get(b, i)
        total = d * d if total is None else total + d * d
    return total if total is not None else F.lit(0.0)


def _squared_distance_hof(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )


def nearest_center(features: Column, centers: Column, dim: int, max_k: int) -> Column:
    """Nearest center as struct(sq_dist double, cluster_id int).

    `centers` is an array of struct(cluster_id, center) with at most `max_k`
    entries. Ties go to the lowest cluster_id because structs compare field by
    field; absent entries are null and `least` skips them.
    """
    if max_k * dim > MAX_UNROLLED_TERMS:
        return F.array_min(
            F.transform(
                centers,
                lambda c: F.struct(
                    _squared_distance_hof(features, c["center"]).alias("sq_dist"),
                    c["cluster_id"].alias("cluster_id"),
                ),
            )
        )
    options = []
    for j in range(max_k):
        c = F.get(centers, j)
        options.append(
            F.when(
                F.size(centers) > j,
                F.struct(
                    squared_distance(features, c["center"], dim).alias("sq_dist"),
                    c["cluster_id"].alias("cluster_id"),
                ),
            )
        )
    return options[0] if len(options) == 1 else F.least(*options)


def flatten_centers(centers: Column, dim: int, max_k: int) -> list[Column]:
    """Spread a packed center array into plain columns `_cid{j}` and `_c{j}_{i}`.

    Applied to the small centers table, so that the per-vector distance
    expression reads plain columns instead of nested array lookups.
    """
    cols = []
    for j in range(max_k):
        c = F.get(centers, j)
        cols.append(c["cluster_id"].alias(f"_cid{j}"))
        for i in range(dim):
            cols.append(F.get(c["center"], i).alias(f"_c{j}_{i}"))
    return cols


def sql_double(v: float) -> str:
    """A double literal in Spark SQL text."""
    r = repr(float(v))
    if r in ("nan", "inf", "-inf"):
        return f"CAST('{r.replace('inf', 'Infinity').replace('nan', 'NaN')}' AS DOUBLE)"
    return f"{r}D"


def _distance_sql(features: str, center: list[str], dim: int, spread_columns: bool = False) -> str:
    terms = []
    for i in range(dim):
        x = f"_x{i}" if spread_columns else f"{features}[{i}]"
        d = f"({x} - {center[i]})"
        terms.append(f"{d} * {d}")
    return " + ".join(terms) if terms else "0.0D"


def _least_sql(options: list[str]) -> str:
    return options[0] if len(options) == 1 else "least(" + ", ".join(options) + ")"


def coordinate_columns(dim: int) -> list[str]:
    """Names of the plain double columns a vector is spread into for training rounds."""
    return [f"_x{i}" for i in range(dim)]


def spread(features: str, dim: int) -> list[Column]:
    """The vector's coordinates as plain double columns `_x{i}`; reading them is cheaper than array access."""
    return [F.col(features)[i].alias(f"_x{i}") for i in range(dim)]


def squared_distances(dim: int, max_k: int) -> list[Column]:
    """`_d{j}`: squared distance from the `_x{i}` columns to each flattened center `_c{j}_{i}`, null without a center."""
    return [
        F.expr(_distance_sql("", [f"_c{j}_{i}" for i in range(dim)], dim, spread_columns=True)).alias(f"_d{j}")
        for j in range(max_k)
    ]


def nearest_measured(ids: Sequence[Column], cluster: str = "cluster_id", distance: str = "sq_dist") -> list[Column]:
    """The center with the least of the `_d{j}` columns, the first of equals, and that distance; `ids` names the centers."""
    distances = [F.col(f"_d{j}") for j in range(len(ids))]
    least = F.least(*distances) if len(ids) > 1 else distances[0]
    return [F.coalesce(*[F.when(d == least, i) for i, d in zip(ids, distances)]).alias(cluster), least.alias(distance)]


def nearest_literal(
    features: str, centers: list[tuple[int, list[float]]], dim: int, *, spread_columns: bool = False
) -> Column:
    """Nearest of fixed centers given as (cluster_id, coordinates), as struct(sq_dist, cluster_id)."""
    options = []
    for cid, c in centers:
        dist = _distance_sql(f"`{features}`", [sql_double(v) for v in c], dim, spread_columns)
        options.append(f"named_struct('sq_dist', {dist}, 'cluster_id', {int(cid)})")
    return F.expr(_least_sql(options))


# Vectors whose distances to all centers of a model are held at once.
DISTANCE_ROWS = 1024


def nearest_rows(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the position of its nearest center (the first of equals) and the squared distance."""
    label = np.zeros(len(points), dtype=int)
    best = np.zeros(len(points))
    for start in range(0, len(points), DISTANCE_ROWS):
        part = points[start : start + DISTANCE_ROWS]
        total = np.zeros((len(part), len(centers)))
        for i in range(points.shape[1]):
            total += (part[:, i, None] - centers[None, :, i]) ** 2
        chosen = total.argmin(axis=1)
        label[start : start + len(part)] = chosen
        best[start : start + len(part)] = total[np.arange(len(part)), chosen]
    return label, best
