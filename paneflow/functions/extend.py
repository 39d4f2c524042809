"""Extension points for user logic.

Built-in jobs use Column expressions only.  When a user's rule cannot be
written that way, these are the supported shapes:

* a row expander with parameters -- a Python UDTF (:class:`WordsInRange` shows
  the shape: one input row, zero or more output rows, positional
  and keyword arguments with defaults);
* a mergeable aggregate with create/add/merge/extract steps --
  :func:`combine_per_key`, which combines inside each partition with pandas
  and merges the partial results per key, so no key's rows are ever
  gathered in one place;
* a scalar function -- a ``pandas_udf``, used like any Column in a projection or a filter;
* composite transforms -- plain ``DataFrame -> DataFrame`` functions chained
  with ``DataFrame.transform``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

_WORD = re.compile(r"[a-z]+")


@udtf(returnType="word: string")
class WordsInRange:
    """Words (runs of a-z after lower-casing) whose length lies in
    ``[lower, upper]``; ``upper`` defaults to no limit."""

    def eval(self, text: str | None, lower: int = 1, upper: int | None = None):
        if text is None:
            return
        for w in _WORD.findall(text.lower()):
            if len(w) >= lower and (upper is None or len(w) <= upper):
                yield (w,)


@dataclass(frozen=True)
class Combiner:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, values:
    pd.Series) -> acc``, ``merge(acc, acc) -> acc``, ``extract(acc) ->
    result``.  Accumulators must be tuples of numbers matching
    ``acc_schema``."""

    create: Callable[[], tuple]
    add: Callable[[tuple, pd.Series], tuple]
    merge: Callable[[tuple, tuple], tuple]
    extract: Callable[[tuple], Any]
    acc_schema: T.StructType
    result_type: T.DataType


def combine_per_key(
    df: DataFrame, keys: Sequence[str], value: str, combiner: Combiner, result: str, held_keys: int = 100_000
) -> DataFrame:
    """Apply a user combiner per key: partial results inside each task, then one merge per key.

    A task holds the partial results of at most about ``held_keys`` keys, beyond which it passes
    them on and starts anew; the merge reads those of a key as a stream.  So neither many
    keys nor a frequent one have to fit in memory.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    acc_names = [f"_acc{i}" for i in range(len(combiner.acc_schema))]
    acc_fields = [T.StructField(name, f.dataType) for name, f in zip(acc_names, combiner.acc_schema)]

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, tuple] = {}
        for pdf in batches:
            for k, grp in pdf.groupby(keys, dropna=False, sort=False):
                # A missing key must equal itself to find its partial result again.
                k = tuple(None if pd.isna(part) else part for part in (k if isinstance(k, tuple) else (k,)))
                accs[k] = combiner.add(accs.get(k) or combiner.create(), grp[value])
            if len(accs) >= held_keys:
                yield frame(accs)
                accs = {}
        if accs:
            yield frame(accs)

    def frame(accs: dict[tuple, tuple]) -> pd.DataFrame:
        return pd.DataFrame([(*k, *acc) for k, acc in accs.items()], columns=keys + acc_names)

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = combiner.create()
        for part in parts:
            for row in part[acc_names].itertuples(index=False, name=None):
                acc = combiner.merge(acc, row)
        yield pd.DataFrame([(*key, combiner.extract(acc))], columns=[*keys, result])

    return (
        df.select(*keys, value)
        .mapInPandas(partials, T.StructType(key_fields + acc_fields))
        .groupBy(*keys)
        .applyInPandas(merge, T.StructType([*key_fields, T.StructField(result, combiner.result_type)]))
    )


def mean_combiner() -> Combiner:
    """Arithmetic mean as a combiner (NaN for no values), the shape of a
    user-written averaging aggregate."""
    return Combiner(
        create=lambda: (0.0, 0),
        add=lambda acc, s: (acc[0] + float(s.dropna().sum()), acc[1] + int(s.notna().sum())),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        extract=lambda acc: acc[0] / acc[1] if acc[1] else float("nan"),
        acc_schema=T.StructType([T.StructField("sum", T.DoubleType()), T.StructField("count", T.LongType())]),
        result_type=T.DoubleType(),
    )
