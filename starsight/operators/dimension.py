"""Joining facts to a dimension, and totals grouped by dimension attributes.

Every analysis starts at the fact and left-joins one dimension on its key:

* a fact row matching several dimension rows (a key delivered twice) counts once
  per match;
* a fact row with a NULL or unknown key counts once, with NULL dimension columns;
* grouping uses the **dimension's** copy of the key, so all unmatched rows fold into
  one all-NULL group.

Join strategy is left to Catalyst and adaptive execution: a dimension whose
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (or, at run time,
the adaptive threshold) is broadcast and the fact is never shuffled for the join;
a larger one is joined by sort-merge, where adaptive skew handling splits the
partitions of hot keys (a house account can own a large share of all lines).

``totals_by_dimension`` goes further for additive measures: it aggregates the fact
per key *before* the join (map-side partial aggregation removes every hot key),
joins one row per key, then re-aggregates by the dimension attributes. Sums,
counts, minima and maxima combine exactly across those two steps, including the
"one count per matching row" rule, because each per-key row is repeated once per
matching dimension row just as the lines would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.operators.spread import looked_up, tasks_for

# Name under which the fact's own copy of the join key survives a dimension join.
FACT_KEY = "_fact_key"


def with_dimension(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left-join ``facts`` to ``dim`` on ``key``, adding ``columns`` from the dimension.

    The result's ``key`` column is the dimension's copy (NULL when unmatched); the
    fact's own value stays available as ``FACT_KEY``.
    """
    wanted = [key] + [c for c in columns if c != key]
    d = dim.select(*wanted)
    f = facts.withColumnRenamed(key, FACT_KEY)
    return f.join(d, f[FACT_KEY] == d[key], "left")


def totals_by_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    by: Sequence[str],
    measures: Sequence[tuple[str, str, str | None]],
    fact_by: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate fact measures by dimension attributes ``by`` and fact-side ``fact_by``.

    ``measures`` holds ``(name, kind, column)`` triples with kind ``sum``, ``min``,
    ``max`` or ``count`` (``count`` of ``None`` counts lines). ``fact_by`` are
    aliased columns computed from the fact, such as an order year. ``by`` are
    dimension columns and may include ``key`` itself (the dimension's copy).

    Returns one row per distinct ``(fact_by, by)`` combination. The result equals
    aggregating the joined lines directly: sums ignore NULLs and are NULL when every
    input is NULL, and a line matching two dimension rows counts twice.
    """
    partial = {
        "sum": lambda c: F.sum(c),
        "min": lambda c: F.min(c),
        "max": lambda c: F.max(c),
        "count": lambda c: F.count(F.lit(1) if c is None else c),
    }
    combine = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.sum}
    per_key = facts.groupBy(key, *fact_by).agg(*[partial[k](c).alias(n) for n, k, c in measures])
    measure_names = {n for n, _, _ in measures}
    fact_names = [c for c in per_key.columns if c != key and c not in measure_names]
    joined = with_dimension(per_key, dim, key, by)
    return joined.groupBy(*fact_names, *by).agg(*[combine[k](n).alias(n) for n, k, _ in measures])


_COMBINE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max, "distinct": F.max}


def aggregate_by_dimension_row(
    lines: DataFrame,
    dim: DataFrame,
    key: str,
    dim_columns: Sequence[str],
    measures: Sequence[tuple[str, str, str | None]],
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Group fact lines by the dimension row they match, aggregating per key before the join.

    Groups are ``key`` (the dimension's copy) plus ``derived`` columns computed from
    ``dim_columns`` (or ``dim_columns`` themselves when ``derived`` is None); all
    lines matching no dimension row (NULL or unknown key) form one group whose
    dimension columns are NULL. ``measures`` are ``(name, kind, column)`` with kind
    ``sum``, ``count`` (``None`` counts lines), ``min``, ``max`` or ``distinct``
    (exact count of distinct non-NULL values).

    The result equals grouping the left-joined lines directly -- a line matching
    two identical dimension rows counts twice in sums and once in distinct
    counts -- but the fact is never joined:

    * additive measures are aggregated per key;
    * values to be counted are reduced to distinct (key, value) pairs, which spreads a hot key over as many
      tasks as it has values, and dealt to tasks of bounded size (see :func:`tasks_for`), since there can be nearly as many pairs as lines;
    * only then are keys looked up. Those of no dimension row fall together, and so may their
      values, which are compared once more, so that each counts once in the unmatched group. Pairs of a
      known key are all different: they are just counted, so that few rows are shuffled again.
    """
    derived = derived or {c: F.col(c) for c in dim_columns}
    additive = [(name, kind, column) for name, kind, column in measures if kind != "distinct"]
    counted = [(name, column) for name, kind, column in measures if kind == "distinct"]
    first = {"sum": F.sum, "min": F.min, "max": F.max, "count": lambda c: F.count(F.lit(1) if c is None else c)}
    per_key = lines.groupBy(F.col(key).alias("_key")).agg(*[first[kind](column).alias(name) for name, kind, column in additive])

    rows = dim.select(key, *dim_columns).where(F.col(key).isNotNull())
    known = rows.select(F.col(key).alias("_known")).distinct()
    same_key = F.col("_key") == F.col("_known")
    parts, tasks = per_key, tasks_for(lines) if counted else 0
    for name, column in counted:
        pairs = lines.select(F.col(key).alias("_key"), F.col(column).alias(f"_{name}")).where(F.col(f"_{name}").isNotNull())
        parts = parts.unionByName(pairs.repartition(tasks, "_key", f"_{name}").distinct(), allowMissingColumns=True)
    found = parts.join(looked_up(known, dim.count()), same_key, "left")
    unmatched = F.col("_known").isNull()
    combined = [_COMBINE[kind](name).alias(name) for name, kind, _ in additive]
    values = [F.when(unmatched, F.col(f"_{name}")).alias(f"_{name}") for name, _ in counted]
    once = found.groupBy("_known", *values).agg(*combined, *[F.count(f"_{name}").alias(name) for name, _ in counted])
    numbers = [F.sum(F.when(unmatched, F.least(name, F.lit(1))).otherwise(F.col(name))).alias(name) for name, _ in counted]
    totals = once.groupBy("_known").agg(*combined, *numbers)
    joined = totals.join(rows, F.col("_known") == F.col(key), "left")
    return joined.groupBy(key, *[expr.alias(name) for name, expr in derived.items()]).agg(*[_COMBINE[kind](name).alias(name) for name, kind, _ in measures])
