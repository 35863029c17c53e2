"""Parsing delivered comma-separated files into typed warehouse rows.

Deliveries arrive as raw lines (``landing_lines``: file name, line number, text,
arrival time). A file's kind follows its name prefix. Line 1 of every file is a
header; a line that is empty once one trailing carriage return is removed is
skipped. Every other line is split at each comma (quotes are ordinary
characters) and accepted only if it has exactly the kind's number of fields and
every non-empty field converts to its column type; otherwise it is rejected and
kept, with its file name and line number, for review. An empty field is NULL.

Conversion rules: integers may have spaces around them and must fit their type
(64-bit keys and ids, 32-bit amounts and costs, quantities 0 to 255); dates must
be valid calendar dates written ``yyyy-MM-dd``; text is kept exactly.

Parsing is a per-line projection: it runs where the lines are read, with no
shuffle, and every rule is a built-in expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.sources.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SALES_SCHEMA

# A dollar sign would also match before a last line break, such as a second carriage return.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class FileKind:
    """A kind of delivered file: its name prefix, target table and typed schema."""

    name: str
    prefix: str
    table: str
    schema: T.StructType
    # Columns whose integer values must lie in a range narrower than their type.
    ranges: tuple[tuple[str, int, int], ...] = ()


CUSTOMERS = FileKind("customers", "crm/customers_", "dim_customers", CUSTOMER_SCHEMA)
PRODUCTS = FileKind("products", "erp/products_", "dim_products", PRODUCT_SCHEMA)
SALES = FileKind("sales", "pos/sales_", "fact_sales", SALES_SCHEMA, ranges=(("quantity", 0, 255),))
KINDS = (CUSTOMERS, PRODUCTS, SALES)


def _convert(field: Column, dtype: T.DataType, bounds: tuple[int, int] | None) -> tuple[Column, Column]:
    """(typed value, converts) for one raw field; an empty field is NULL and converts."""
    empty = field == ""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        wide = F.trim(field).try_cast("bigint")
        in_type = {T.LongType: None, T.IntegerType: (-(2**31), 2**31 - 1), T.ShortType: (-(2**15), 2**15 - 1)}[
            type(dtype)
        ]
        lo, hi = bounds or in_type or (None, None)
        fits = wide.isNotNull()
        if lo is not None:
            fits = fits & wide.between(lo, hi)
        ok = empty | (field.rlike(_INTEGER) & fits)
        return F.when(~empty & ok, wide.cast(dtype)), ok
    if isinstance(dtype, T.DateType):
        parsed = F.try_to_date(field, "yyyy-MM-dd")
        ok = empty | (field.rlike(_DATE) & parsed.isNotNull())
        return F.when(~empty & ok, parsed), ok
    return F.when(~empty, field), F.lit(True)


def _fields(kind: FileKind, lines: DataFrame) -> DataFrame:
    """Data lines of ``kind`` with their split fields (``_fields``) and text (``_text``)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.where(F.col("file_name").startswith(kind.prefix))
        .where(F.col("line_no") != 1)
        .withColumn("_text", text)
        .where(F.col("_text") != "")
        .withColumn("_fields", F.split(F.col("_text"), ",", -1))
    )


def _typed(kind: FileKind, lines: DataFrame) -> DataFrame:
    """Every data line of ``kind`` with typed columns and an ``_accepted`` flag.

    The typed row is emitted through a one-element ``inline`` generator. A filter
    on its output cannot be pushed below the generator, so the split fields are
    computed once per line instead of being re-expanded into every condition.
    """
    parts = _fields(kind, lines)
    bounds = {name: (lo, hi) for name, lo, hi in kind.ranges}
    values, oks = [], [F.size("_fields") == len(kind.schema.fields)]
    for i, field in enumerate(kind.schema.fields):
        raw = F.get(F.col("_fields"), i)
        value, ok = _convert(raw, field.dataType, bounds.get(field.name))
        values.append(value.alias(field.name))
        oks.append(F.coalesce(ok, F.lit(False)))
    accepted = oks[0]
    for ok in oks[1:]:
        accepted = accepted & ok
    origin = ["file_name", "line_no", "line", "received_at"]
    row = F.struct(*[F.col(c) for c in origin], *values, accepted.alias("_accepted"))
    return parts.select(F.inline(F.array(row)))


def accepted_rows(kind: FileKind, lines: DataFrame, with_origin: bool = False) -> DataFrame:
    """Typed rows of every accepted data line of ``kind``; repeats are kept.

    With ``with_origin`` the rows also carry ``file_name``, ``line_no`` and
    ``received_at`` of their line.
    """
    typed = _typed(kind, lines).where("_accepted")
    origin = ["file_name", "line_no", "received_at"] if with_origin else []
    return typed.select(*kind.schema.names, *origin)


def rejected_rows(kind: FileKind, lines: DataFrame) -> DataFrame:
    """Data lines of ``kind`` that do not load: ``file_name, line_no, line, kind``."""
    return (
        _typed(kind, lines)
        .where(~F.col("_accepted"))
        .select("file_name", "line_no", "line", F.lit(kind.name).alias("kind"))
    )


def load_customers(lines: DataFrame) -> DataFrame:
    """Typed customer rows from delivered customer files (ten fields)."""
    return accepted_rows(CUSTOMERS, lines)


def load_products(lines: DataFrame) -> DataFrame:
    """Typed product rows from delivered product files (eleven fields)."""
    return accepted_rows(PRODUCTS, lines)


def load_sales(lines: DataFrame) -> DataFrame:
    """Typed order-line rows from delivered sales files (nine fields)."""
    return accepted_rows(SALES, lines)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every delivered data line that its kind's load rejects; files of no kind are ignored."""
    out = rejected_rows(KINDS[0], lines)
    for kind in KINDS[1:]:
        out = out.unionByName(rejected_rows(kind, lines))
    return out


def counts_by_file(lines: DataFrame) -> DataFrame:
    """Per file of a known kind, also one that holds only a header: its target table, accepted and rejected lines."""
    parts = []
    for kind in KINDS:
        headers = lines.where(F.col("file_name").startswith(kind.prefix) & (F.col("line_no") == 1))
        tagged = _typed(kind, lines).select("file_name", "_accepted").unionByName(headers.select("file_name", F.lit(None).cast("boolean").alias("_accepted")))
        parts.append(tagged.select("file_name", F.lit(kind.table).alias("table_name"), "_accepted"))
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("file_name", "table_name")
        .agg(F.count_if("_accepted").alias("loaded_rows"), F.count_if(~F.col("_accepted")).alias("rejected_lines"))
    )


_SQL_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.ShortType: "SMALLINT", T.DateType: "DATE"}
_SQL_RANGES = {T.IntegerType: (-(2**31), 2**31 - 1), T.ShortType: (-(2**15), 2**15 - 1)}


def _field_sql(i: int, field: T.StructField, bounds: tuple[int, int] | None) -> tuple[str, str]:
    raw = f"f[{i + 1}]"
    kind = type(field.dataType)
    if kind in (T.LongType, T.IntegerType, T.ShortType):
        wide = f"TRY_CAST(trim({raw}, ' ') AS BIGINT)"
        lo, hi = bounds or _SQL_RANGES.get(kind, (None, None))
        fits = f"{wide} IS NOT NULL" + (f" AND {wide} BETWEEN {lo} AND {hi}" if lo is not None else "")
        ok = f"({raw} = '' OR (regexp_matches({raw}, '^ *[+-]?[0-9]+ *$') AND {fits}))"
        return f"CASE WHEN {raw} <> '' THEN CAST({wide} AS {_SQL_TYPES[kind]}) END AS {field.name}", ok
    if kind is T.DateType:
        ok = f"({raw} = '' OR (regexp_matches({raw}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST({raw} AS DATE) IS NOT NULL))"
        return f"CASE WHEN {raw} <> '' THEN TRY_CAST({raw} AS DATE) END AS {field.name}", ok
    return f"CASE WHEN {raw} <> '' THEN {raw} END AS {field.name}", "TRUE"


def _typed_sql(kind: FileKind) -> str:
    bounds = {name: (lo, hi) for name, lo, hi in kind.ranges}
    pairs = [_field_sql(i, f, bounds.get(f.name)) for i, f in enumerate(kind.schema.fields)]
    accepted = " AND ".join([f"len(f) = {len(kind.schema.fields)}"] + [ok for _, ok in pairs])
    return (
        "SELECT file_name, line_no, line, " + ", ".join(v for v, _ in pairs)
        + f", coalesce({accepted}, FALSE) AS _accepted FROM ("
        "SELECT *, string_split(t, ',') AS f FROM ("
        "SELECT *, regexp_replace(line, '\\r$', '') AS t FROM landing_lines "
        f"WHERE starts_with(file_name, '{kind.prefix}') AND line_no <> 1) WHERE t <> '')"
    )


def _accepted_sql(kind: FileKind) -> str:
    return f"SELECT {', '.join(kind.schema.names)} FROM ({_typed_sql(kind)}) WHERE _accepted"


LOAD_CUSTOMERS_SQL = _accepted_sql(CUSTOMERS)
LOAD_PRODUCTS_SQL = _accepted_sql(PRODUCTS)
LOAD_SALES_SQL = _accepted_sql(SALES)
REJECTED_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, line_no, line, '{k.name}' AS kind FROM ({_typed_sql(k)}) WHERE NOT _accepted" for k in KINDS
)
LOAD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k.table}' AS table_name, count(*) FILTER (WHERE _accepted) AS loaded_rows, "
    f"count(*) FILTER (WHERE NOT _accepted) AS rejected_lines FROM ({_typed_sql(k)})"
    for k in KINDS
)
