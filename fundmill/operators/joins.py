"""Joins that handle skewed keys."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.functions.sql import alias_expressions
from fundmill.session import get_shuffle_partitions

# Target number of row pairs per task for a single key in a many-to-many join.
PAIRS_PER_CELL = 250_000

# Above this row count, an input is a bulk load, not an incremental one: too large to broadcast, costly to shuffle.
BULK_ROWS = 250_000

_join_counter = count()


def is_bulk(row_count: int) -> bool:
    """Return whether ``row_count`` exceeds ``BULK_ROWS``."""
    return row_count > BULK_ROWS


def hint_shuffle_if_bulk(rows: DataFrame, row_count: int) -> DataFrame:
    """Prevent a join input from being broadcast if ``row_count``, an upper bound on its size, exceeds ``BULK_ROWS``.

    Spark estimates size from the compressed files and the fraction of columns read, so it can estimate
    millions of keys from a wide table at only a few megabytes.
    """
    return rows.hint("merge") if is_bulk(row_count) else rows


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Perform an inner or left equi-join whose hot keys adaptive query execution (AQE) can always split.

    ``keys`` are columns present on both sides, and ``also`` is an additional join condition. The result
    has the left columns, followed by the right non-key columns.

    Spark broadcasts a side that it estimates to be small enough and otherwise shuffles both. AQE then
    splits a skewed partition across tasks, but only if the join has its own shuffles. A join adjacent
    to an aggregation, window or join on the same key shares that operator's partitioning, so the hot
    key stays in one task. Also joining on a hash of the key, salted differently for every join,
    prevents this sharing without changing the result.
    """
    keys = [keys] if isinstance(keys, str) else keys
    salt = f"'{next(_join_counter)}'"
    left_types = dict(left.dtypes)
    # Equal numbers of different widths hash differently, so cast the right keys to the left types first.
    right_hash = f"xxhash64({', '.join(f'try_cast({key} AS {left_types[key]})' for key in keys)}, {salt})"
    right_key_exprs = {
        "_right_hash": right_hash,
        **{f"_right_{key}": key for key in keys},
    }
    right_value_exprs = (
        [] if how in ("left_semi", "left_anti") else [f"* EXCEPT ({', '.join(keys)})"]
    )
    key_conditions = [
        f"xxhash64({', '.join(keys)}, {salt}) = _right_hash",
        *(f"{key} = _right_{key}" for key in keys),
    ]
    joined_df = left.join(
        right.selectExpr(*alias_expressions(right_key_exprs), *right_value_exprs),
        expr(" AND ".join([*key_conditions, f"({also})"])),
        how,
    )
    return joined_df.drop(*right_key_exprs) if right_value_exprs else joined_df


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    also: str = "true",
    exploded: bool = False,
) -> DataFrame:
    """Perform an inner :func:`skew_join` on keys that repeat on both sides. Both inputs are read more than once.

    Such a key can have a small input but a huge output, which AQE does not detect. This join therefore
    counts the rows per key and salts each hot key over a grid: a left row is replicated across one grid
    row and a right row across one grid column, so each pair is produced in exactly one cell.

    Set ``exploded`` to always shuffle the inputs. Spark estimates exploded inputs at the size of their
    source files and would otherwise broadcast them regardless of their row count.
    """
    keys = list(keys)
    tagged_keys_df = left.selectExpr(*keys, "1 AS _left").unionByName(
        right.selectExpr(*keys, "0 AS _left")
    )
    key_counts_df = tagged_keys_df.groupBy(*keys).agg(
        expr("double(sum(_left)) AS _lefts"), expr("count_if(_left = 0) AS _rights")
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    # Square cells minimize row replication, and a few cells per partition are enough to balance the load.
    grid_sizes_df = (
        key_counts_df.where(f"_lefts * _rights > {PAIRS_PER_CELL}")
        .selectExpr(
            "*",
            f"least(_lefts * _rights / {PAIRS_PER_CELL}, {8 * num_partitions}) AS _cells",
        )
        .selectExpr(
            "*", "int(ceil(least(sqrt(_cells * _lefts / _rights), _cells))) AS _height"
        )
        .selectExpr(*keys, "_height", "int(ceil(_cells / _height)) AS _width")
    )
    hot_keys = materialize(grid_sizes_df, "hot-keys")

    def hint_shuffle_if_exploded(rows: DataFrame) -> DataFrame:
        return rows.hint("merge") if exploded else rows

    if not hot_keys.row_count:
        return skew_join(left, hint_shuffle_if_exploded(right), keys, also=also)
    hot_keys_df = (
        hot_keys.read().hint("merge" if is_bulk(hot_keys.row_count) else "broadcast")
        if exploded
        else hot_keys.read()
    )

    def salt_hot_rows(rows: DataFrame, hash_dim: str, replicate_dim: str) -> DataFrame:
        return (
            skew_join(rows, hot_keys_df, keys).selectExpr(
                *rows.columns,
                f"pmod(hash({', '.join(rows.columns)}), {hash_dim}) AS {hash_dim}_at",
                f"explode(sequence(0, {replicate_dim} - 1)) AS {replicate_dim}_at",
            )
            # An explicit partition count stops AQE from coalescing these small inputs into one task.
            .repartition(num_partitions, *salted_keys)
        )

    salted_keys = [*keys, "_height_at", "_width_at"]
    hot_joined_df = (
        salt_hot_rows(left, "_height", "_width")
        .join(
            hint_shuffle_if_exploded(salt_hot_rows(right, "_width", "_height")),
            salted_keys,
        )
        .where(also)
    )
    unskewed_left, unskewed_right = (
        skew_join(rows, hot_keys_df, keys, "left_anti") for rows in (left, right)
    )
    return skew_join(
        unskewed_left, hint_shuffle_if_exploded(unskewed_right), keys, also=also
    ).unionByName(hot_joined_df.drop(*salted_keys[-2:]))


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join unique parents to their children, where the number of children per parent may be skewed.

    Spark cannot split skewed partitions on the nullable side of an outer join, so this unions an
    inner join with the parents that have no children.
    """
    childless_df = skew_join(parents, children.select(key).distinct(), key, "left_anti")
    return skew_join(parents, children, key).unionByName(
        childless_df, allowMissingColumns=True
    )
