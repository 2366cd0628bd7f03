"""Schema contracts: compare a DataFrame's columns with a fixed layout before any data moves.

Checks read only the schema (the Parquet footer), never rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class SchemaDifference:
    """One difference between an actual schema and a contract."""

    column_name: str
    kind: str  # case, missing, type, order, extra, nullability
    expected: str | None
    actual: str | None


class SchemaMismatchError(ValueError):
    """Raised when a frame's columns differ from its contract; lists every difference."""

    def __init__(self, differences: list[SchemaDifference], label: str = "input"):
        self.differences = differences
        lines = [f"{d.kind} {d.column_name}: expected {d.expected}, actual {d.actual}"
                 for d in differences]
        super().__init__(f"{label} does not match its contract:\n  " + "\n  ".join(lines))


def schema_diff(actual: T.StructType, contract: T.StructType, *,
                check_nullability: bool = False,
                ignore: tuple[str, ...] = ()) -> list[SchemaDifference]:
    """Every difference between ``actual`` and ``contract``, in contract order then extras.

    Names match exactly. A contract column that is absent but present under other letter case is
    a ``case`` difference (plus ``type`` if its type differs too); otherwise ``missing``. A
    present column of another type is ``type``; of the same type at another 1-based position,
    ``order``. A column matching no contract name even ignoring case is ``extra``.
    """
    fields = [f for f in actual.fields if f.name not in ignore]
    by_name = {f.name: (i + 1, f) for i, f in enumerate(fields)}
    by_lower: dict[str, list[tuple[int, T.StructField]]] = {}
    for i, f in enumerate(fields):
        by_lower.setdefault(f.name.lower(), []).append((i + 1, f))
    contract_names = {f.name for f in contract.fields}
    contract_lower = {f.name.lower() for f in contract.fields}
    out: list[SchemaDifference] = []
    for pos, cf in enumerate(contract.fields, start=1):
        expected_type = cf.dataType.simpleString()
        if cf.name in by_name:
            apos, af = by_name[cf.name]
            actual_type = af.dataType.simpleString()
            if actual_type != expected_type:
                out.append(SchemaDifference(cf.name, "type", expected_type, actual_type))
            elif apos != pos:
                out.append(SchemaDifference(cf.name, "order", str(pos), str(apos)))
            if check_nullability and af.nullable != cf.nullable:
                out.append(SchemaDifference(cf.name, "nullability", str(cf.nullable),
                                            str(af.nullable)))
            continue
        alike = [(p, f) for p, f in by_lower.get(cf.name.lower(), [])
                 if f.name not in contract_names]
        if alike:
            _, af = alike[0]
            out.append(SchemaDifference(cf.name, "case", None, af.name))
            actual_type = af.dataType.simpleString()
            if actual_type != expected_type:
                out.append(SchemaDifference(cf.name, "type", expected_type, actual_type))
        else:
            out.append(SchemaDifference(cf.name, "missing", expected_type, None))
    for f in fields:
        if f.name not in contract_names and f.name.lower() not in contract_lower:
            out.append(SchemaDifference(f.name, "extra", None, f.dataType.simpleString()))
    return out


def require_schema(df: DataFrame, contract: T.StructType, *, label: str = "input",
                   check_nullability: bool = False, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Return ``df`` unchanged if its columns equal the contract, else raise
    :class:`SchemaMismatchError` naming every difference."""
    diffs = schema_diff(df.schema, contract, check_nullability=check_nullability, ignore=ignore)
    if diffs:
        raise SchemaMismatchError(diffs, label)
    return df
