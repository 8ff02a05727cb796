"""A skew-resistant join that salts hot keys to keep tasks balanced, regardless of the session configuration."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import X, Y, quoted
from pairloom.functions.hashing import hash_bucket, every_bucket
from pairloom.workspace import shuffle_partitions

MIN_HOT_ROWS = 50
_HOT_KEYS_PER_TASK = 2
MIN_HOT_KEY_ROWS = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[Column | str] = (),
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Run ``rows.join(table, on, how)`` as an inner, left, semi or anti join that handles key skew in ``rows``.

    Unless Spark will broadcast ``table``, the join keys are counted first: in ``rows`` or, if that is expensive to
    compute, in ``count_in``, a table with a similar key distribution. Rows with a hot key, including null, are then
    salted by a hash of ``spread_by`` (all hashable columns by default), and the matching rows of ``table`` are
    replicated for each salt.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = HotKeys.before_joining(
        table, rows if count_in is None else count_in, keys
    )
    return hot_keys.join(rows, table, how, spread_by)


def join_pair_endpoints(
    pairs: DataFrame, x_table: DataFrame, y_table: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join a table to each endpoint of ``pairs``, salting a hub node's pairs by their other endpoint."""
    with_x = lookup(pairs, x_table, [*by, X], "left", spread_by=[Y])
    return lookup(with_x, y_table, [*by, Y], "left", spread_by=[X], count_in=pairs)


@dataclass(frozen=True)
class HotKeys:
    """Join keys with more than half an average task's rows. Can be computed once and reused across joins.

    ``salts`` holds each hot key's hash and its number of salt buckets. It has at most two rows per task, regardless
    of the data, and is None if no key needs salting.
    """

    keys: list[str]
    salts: DataFrame | None

    @classmethod
    def before_joining(
        cls, table: DataFrame, rows: DataFrame, keys: list[str]
    ) -> "HotKeys":
        """Find the hot keys of ``rows``, or skip the count and report none if ``table`` will be broadcast."""
        if will_be_broadcast(table):
            return cls(keys, None)
        return cls.of(rows, keys, shuffle_partitions(rows.sparkSession))

    @classmethod
    def of(cls, rows: DataFrame, keys: list[str], num_tasks: int) -> "HotKeys":
        """Find the keys that are hot when ``rows`` is partitioned across ``num_tasks`` tasks."""
        key_counts = rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
        count = F.col("count")
        rows_per_task = key_counts.agg(F.sum(count) / num_tasks).scalar()
        hot_keys = key_counts.filter(
            (count >= MIN_HOT_ROWS) & (count * _HOT_KEYS_PER_TASK > rows_per_task)
        )
        num_salts = F.least(count, F.ceil(count * MIN_HOT_KEY_ROWS / rows_per_task))
        salt_table = hot_keys.select("key_hash", num_salts.alias("salts")).toArrow()
        return cls(
            keys,
            rows.sparkSession.createDataFrame(salt_table) if len(salt_table) else None,
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str,
        spread_by: Sequence[Column | str] = (),
    ) -> DataFrame:
        if self.salts is None:
            return rows.join(table, self.keys, how)
        salt_col = unique_column_name("salt", rows, table)
        replicated = self.copies(table, rows, salt_col)
        return (
            self.spread(rows, salt_col, spread_by)
            .join(replicated, [*self.keys, salt_col], how)
            .drop(salt_col)
        )

    def copies(self, table: DataFrame, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row of ``table`` once per ``salt_col`` value its key can take in the salted ``rows``."""
        return self._salted(table, rows, salt_col, every_bucket)

    def spread(
        self, rows: DataFrame, salt_col: str, spread_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Add ``salt_col``, which splits the rows of each hot key into buckets and is 0 for all other keys."""
        if self.salts is None:
            return rows.withColumn(salt_col, F.lit(0))
        return self._salted(
            rows,
            rows,
            salt_col,
            lambda n: hash_bucket(n, *(spread_by or hashable_columns(rows))),
        )

    def _salted(
        self,
        df: DataFrame,
        skewed: DataFrame,
        salt_col: str,
        salt_fn: Callable[[Column], Column],
    ) -> DataFrame:
        hash_col = unique_column_name("key_hash", df)
        salts_col = unique_column_name("salts", df)
        key_fields = skewed.select(self.keys).schema.toNullable()
        key_hash = F.xxhash64(
            *(
                F.col(key).try_cast(field.dataType)
                for key, field in zip(self.keys, key_fields)
            )
        )
        joined = df.withColumn(hash_col, key_hash).join(
            F.broadcast(self.salts.toDF(hash_col, salts_col)), hash_col, "left"
        )
        return joined.withColumn(
            salt_col, salt_fn(F.coalesce(salts_col, F.lit(1)))
        ).drop(hash_col, salts_col)


def will_be_broadcast(table: DataFrame) -> bool:
    """Whether the planner knows ``table`` to be under ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: about the file size for a stored table, but far too high after a join."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def hashable_columns(rows: DataFrame) -> list[str]:
    return [
        quoted(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
