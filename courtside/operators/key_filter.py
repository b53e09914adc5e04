"""Filter a stored table to the keys of an incoming batch using predicate pushdown."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import quoted
from courtside.operators.joins import lookup, split_by_bloom_filter
from courtside.scratch import materialize_with_metrics

MAX_RANGES = 32

# Keys are bucketed by log distance from the median, which limits each column to 1,500 buckets.
_BUCKETS_PER_LOG_UNIT = 16

# SQL templates that convert each supported type to bigint, and an integer back to a literal of that type.
_TO_BIGINT_SQL = {"int": "bigint({})", "bigint": "{}", "date": "bigint(unix_date({}))"}
_TO_LITERAL_SQL = {
    "int": "int({}L)",
    "bigint": "{}L",
    "date": "date_from_unix_date({})",
}


class KeyFilter:
    """Materializes the distinct ``keys`` and computes a few covering ranges per integer or date column.

    The ranges exclude the widest gaps between keys, so one very old key in a batch does not cause a full table scan.
    Partitions, row groups and pages outside the ranges are pruned.
    """

    def __init__(self, keys: DataFrame):
        self._types = {
            name: dtype for name, dtype in keys.dtypes if dtype in _TO_BIGINT_SQL
        }
        bigint_cols = {
            name: F.expr(_TO_BIGINT_SQL[dtype].format(quoted(name)))
            for name, dtype in self._types.items()
        }
        metrics = {
            name: F.percentile_approx(value, 0.5, 100)
            for name, value in bigint_cols.items()
        }
        self.keys, metrics = materialize_with_metrics(
            keys.distinct(), "keys", _count=F.count("*"), **metrics
        )
        self._count = metrics["_count"]
        self._ranges: dict[str, list[tuple[int, int]]] = {
            name: [] for name in bigint_cols
        }
        self._with_nulls: set[str] = set()
        if bigint_cols:
            buckets = F.inline(
                F.array(
                    *(
                        _bucket_value(name, value, metrics[name] or 0)
                        for name, value in bigint_cols.items()
                    )
                )
            )
            bucket_ranges = (
                self.keys.select(buckets)
                .groupBy("name", "cell")
                .agg(F.min("number"), F.max("number"))
            )
            for name, _, low, high in bucket_ranges.collect():
                if low is None:
                    self._with_nulls.add(name)
                else:
                    self._ranges[name].append((low, high))

    def covers(
        self, key_col: str, target_col: str | None = None, reach: int = 0
    ) -> Column:
        """Return a predicate testing whether ``target_col`` falls within the ranges of ``key_col``.

        ``target_col`` defaults to ``key_col``. ``reach`` extends the upper bound of each range.
        """
        target_col, to_literal = (
            quoted(target_col or key_col),
            _TO_LITERAL_SQL[self._types[key_col]].format,
        )
        ranges = _merge_ranges(
            (low, high + reach) for low, high in self._ranges[key_col]
        )
        predicates = (
            f"{target_col} >= {to_literal(low)} AND {target_col} <= {to_literal(high)}"
            for low, high in ranges
        )
        return F.expr(
            " OR ".join(
                (
                    f"{target_col} IS NULL" if key_col in self._with_nulls else "false",
                    *predicates,
                )
            )
        )

    def nearby(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the key ranges without a join, returning a superset of the matching rows."""
        for name in self._ranges:
            df = df.where(self.covers(name))
        return df

    def likely(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`nearby`, then a Bloom filter to drop most non-matching rows without shuffling ``df``."""
        return split_by_bloom_filter(self.nearby(df), self.keys, self._count)[0]

    def apply(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows of ``df`` that match a key, using null-safe equality."""
        return lookup(
            self.nearby(df), self.keys, self.keys.columns, "left_semi", match_nulls=True
        )


def _bucket_value(name: str, value: Column, median: int) -> Column:
    distance = (value.cast("decimal(20, 0)") - median).cast("double")
    bucket = F.rint(
        F.signum(distance) * F.log1p(F.abs(distance)) * _BUCKETS_PER_LOG_UNIT
    )
    return F.struct(
        F.lit(name).alias("name"), bucket.alias("cell"), value.alias("number")
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``MAX_RANGES`` covering ranges by closing all but the widest gaps."""
    ranges = sorted(ranges)
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    widest_gaps = sorted((i for i in gaps if gaps[i] > 1), key=gaps.get, reverse=True)
    starts = [0, *sorted(widest_gaps[: MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(starts, starts[1:])
        if start < end
    ]
