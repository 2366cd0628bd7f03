"""Row cleaning operators. Each is a lazy ``DataFrame -> DataFrame`` step over Spark built-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.functions import (normalize_name, strict_timestamp, trim_spaces_upper, valid_lat,
                               valid_lon)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column.

    NULL equals NULL, NaN equals NaN and 0.0 equals -0.0; text compares exactly. Spark combines
    copies map-side before the one shuffle on the whole row.
    """
    return df.dropDuplicates()


def fill_nulls(df: DataFrame, defaults: dict[str, object], codes_as_text: bool = False) -> DataFrame:
    """Replace missing values with per-column defaults, respecting each column's type.

    For numeric columns NULL and NaN are missing and take a numeric default. Text defaults apply
    to text columns. A text default aimed at a numeric column leaves it unchanged, since no
    numeric value can represent it, unless ``codes_as_text`` is set: then the column becomes
    text (NaN turning into NULL first) and takes the default. Every named column must exist.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in defaults if c not in types]
    if missing:
        raise ValueError(f"cannot fill absent columns: {missing}")
    exprs = {}
    for name, value in defaults.items():
        dt = types[name]
        c = F.col(name)
        if isinstance(dt, (T.DoubleType, T.FloatType)) and isinstance(value, (int, float)):
            exprs[name] = F.when(c.isNull() | F.isnan(c), F.lit(value).cast(dt)).otherwise(c)
        elif isinstance(dt, T.NumericType) and isinstance(value, (int, float)):
            exprs[name] = F.coalesce(c, F.lit(value).cast(dt))
        elif isinstance(dt, T.StringType) and isinstance(value, str):
            exprs[name] = F.coalesce(c, F.lit(value))
        elif codes_as_text and isinstance(dt, T.NumericType) and isinstance(value, str):
            as_number = F.when(~F.isnan(c), c) if isinstance(dt, (T.DoubleType, T.FloatType)) else c
            exprs[name] = F.coalesce(as_number.cast("string"), F.lit(value))
    return df.withColumns(exprs) if exprs else df


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns in place; a value that does not fit the target type becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def normalize_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim spaces at both ends, then upper-case; tabs stay and NULL stays NULL."""
    return df.withColumns({c: trim_spaces_upper(c) for c in columns})


def parse_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse timestamp text in place; anything not of the exact accepted form becomes NULL and
    the row is kept."""
    return df.withColumns({c: strict_timestamp(c) for c in columns})


def valid_coordinates(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Keep rows whose every (longitude, latitude) pair lies on the globe, ends included.

    NULL and NaN fail; (0, 0) passes. The predicate is plain comparisons, so Spark pushes it into
    the Parquet scan.
    """
    cond = F.lit(True)
    for lon, lat in pairs:
        cond = cond & valid_lon(lon) & valid_lat(lat)
    return df.where(cond)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names and replace each non-alphanumeric character by ``_``.

    Raises when two columns would get the same name, rather than silently shadowing one.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for src, dst in zip(df.columns, names):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both normalise to {dst!r}")
        seen[dst] = src
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove columns by name, ignoring case and names that are absent."""
    return df.drop(*columns)
