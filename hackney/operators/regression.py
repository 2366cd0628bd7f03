"""Linear fare models fitted per group by ordinary least squares, inside Spark aggregates.

A least-squares fit with an intercept only needs the feature means, the feature covariance
matrix and the feature-label covariances. Spark's ``covar_pop`` and ``avg`` aggregates compute
them with mergeable, numerically stable partial states, so one grouped aggregation fits every
month at once, each task sending one small partial state per group. The 3x3 normal equations are
then solved per group with column expressions (Cramer's rule), still inside the JVM. A group
needs at least ``len(features) + 1`` rows; its coefficients are NULL when the covariance matrix is
singular relative to its scale, that is when the fit is not unique.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions import usable
from hackney.presets import FEATURES, LABEL

COEF_NAMES = [f"coef_{f}" for f in FEATURES]
# Relative determinant below which the covariance matrix counts as singular.
SINGULAR_TOLERANCE = 1e-12


def training_rows(staged: DataFrame, keys: list[str], on_invalid: str = "skip") -> DataFrame:
    """Rows with usable features and label: ``keys``, ``features`` (array of doubles in
    ``FEATURES`` order, the 32-bit distance widened) and the label.

    With ``on_invalid="skip"`` rows with a NULL or NaN feature or label are left out; with
    ``"error"`` any such row fails the job when it runs.
    """
    cols = [F.col(c).cast("double") for c in FEATURES]
    ok = usable(F.col(LABEL))
    for c in cols:
        ok = ok & usable(c)
    df = staged
    if on_invalid == "skip":
        df = df.where(ok)
    elif on_invalid == "error":
        df = df.withColumn("_ok", F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("training row with NULL or NaN feature or label"))))
        df = df.where(F.col("_ok")).drop("_ok")
    else:
        raise ValueError("on_invalid must be 'skip' or 'error'")
    return df.select(*keys, F.array(*cols).alias("features"), F.col(LABEL).alias(LABEL))


def assemble_features(staged: DataFrame, keys: list[str], on_invalid: str = "error",
                      out: str = "features") -> DataFrame:
    """MLlib feature vectors: ``keys``, ``out`` (a vector of ``FEATURES`` in order) and the label.

    ``VectorAssembler`` raises on a NULL or NaN feature with ``on_invalid="error"`` and drops
    the row with ``"skip"``; rows with a NULL or NaN label follow the same rule.
    """
    if on_invalid not in ("error", "skip"):
        raise ValueError("on_invalid must be 'skip' or 'error'")
    df = staged.select(*keys, *[F.col(c).cast("double").alias(c) for c in FEATURES], LABEL)
    label_ok = usable(F.col(LABEL))
    if on_invalid == "skip":
        df = df.where(label_ok)
    else:
        df = df.withColumn(LABEL, F.when(label_ok, F.col(LABEL)).otherwise(
            F.raise_error(F.lit("training row with NULL or NaN label"))))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol=out, handleInvalid=on_invalid)
    return assembler.transform(df).select(*keys, out, LABEL)


def skipped_rows(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, how many staged rows the training table leaves out."""
    ok = usable(F.col(LABEL))
    for c in FEATURES:
        ok = ok & usable(F.col(c).cast("double"))
    return staged.groupBy(*keys).agg(F.count(F.when(~ok, 1)).alias("skipped_rows"))


def _det3(m: list[list[Column]]) -> Column:
    return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))


def fit_ols(training: DataFrame, keys: list[str], features: str = "features",
            label: str = LABEL, min_rows: int | None = None,
            unique_only: bool = False, where: Column | None = None,
            extra: dict[str, Column] | None = None) -> DataFrame:
    """Least-squares fit of ``label`` on the three features with an intercept, per group.

    Returns ``keys``, ``intercept``, one ``coef_*`` column per feature and ``n_rows``. Every row
    counts once, repeated rows included. Groups with fewer than ``min_rows`` rows (default: one
    more than the number of features) are left out. Where the covariance matrix is singular the
    fit is not unique: the group keeps its row with NULL coefficients, or is left out with
    ``unique_only``. With ``where`` only rows where it holds are fitted (and counted), and
    ``extra`` aggregates (by name) over all the group's rows are returned beside the fit, all in
    one pass.
    """
    k = len(FEATURES)
    min_rows = k + 1 if min_rows is None else min_rows
    x = [F.col(features)[i] for i in range(k)]
    y = F.col(label)
    if where is not None:
        x = [F.when(where, xi) for xi in x]
        y = F.when(where, y)
    counted = F.lit(1) if where is None else F.when(where, F.lit(1))
    extra = extra or {}
    aggs = [F.count(counted).alias("n_rows"), F.avg(y).alias("my"),
            *[c.alias(name) for name, c in extra.items()]]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(k)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(x[i], y).alias(f"cy{i}") for i in range(k)]
    stats = training.groupBy(*keys).agg(*aggs)

    def c(i, j):
        return F.col(f"c{min(i, j)}{max(i, j)}")

    a = [[c(i, j) for j in range(k)] for i in range(k)]
    b = [F.col(f"cy{i}") for i in range(k)]
    det = _det3(a)
    scale = F.abs(c(0, 0) * c(1, 1) * c(2, 2))
    unique = (scale > 0) & (F.abs(det) > scale * SINGULAR_TOLERANCE)
    coefs = []
    for col_i in range(k):
        m = [[b[r] if j == col_i else a[r][j] for j in range(k)] for r in range(k)]
        coefs.append(F.when(unique, _det3(m) / det))
    kept = stats.where(F.col("n_rows") >= min_rows)
    if unique_only:
        kept = kept.where(unique)
    extra_names = list(extra)
    out = kept.select(*keys, "n_rows", "my", *[F.col(f"m{i}") for i in range(k)],
                      *[coefs[i].alias(COEF_NAMES[i]) for i in range(k)], *extra_names)
    intercept = F.col("my")
    for i in range(k):
        intercept = intercept - F.col(COEF_NAMES[i]) * F.col(f"m{i}")
    return out.select(*keys, intercept.alias("intercept"), *COEF_NAMES,
                      F.col("n_rows").cast("bigint").alias("n_rows"), *extra_names)


def prediction(features: Column | str = "features") -> Column:
    """intercept + sum of coefficient times feature, with the model's columns in scope."""
    f = F.col(features) if isinstance(features, str) else features
    out = F.col("intercept")
    for i, name in enumerate(COEF_NAMES):
        out = out + F.col(name) * f[i]
    return out
