"""Many-to-one joins that handle skewed keys.

Adaptive query execution is not enough here: it does not split a skewed join whose other side is an
aggregate on the same key, which is the case whenever per-key counts are joined back to their source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibblefit.functions.expressions import quoted
from kibblefit.operators.concurrency import run_concurrently
from kibblefit.operators.sizing import SizedFrame, checkpoint_and_measure
from kibblefit.session import get_hot_key_threshold

# The hot key list is broadcast, with a hash and a bucket count per key. Keys beyond the limit are not
# salted, but none of them can account for more than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 100_000

# If the counts are too large to broadcast, up to this many of the most frequent keys still are (a few MB for any
# table). That costs a second scan, so they must cover this share of the rows with duplicate keys.
_MAX_COMMON_KEYS = 100_000
_MIN_FREQUENT_KEY_SHARE = 0.2

GroupingKeys = Mapping[str, Sequence[str]]


def count_by(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count rows per key, returning the key columns followed by the count. Null keys form their own group."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def lookup_join(
    rows: DataFrame | SizedFrame,
    lookup_table: DataFrame | SizedFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join the non-key columns of ``lookup_table``, which must have at most one row per key, onto ``rows``.

    A side that is a small enough :class:`SizedFrame` is broadcast. Otherwise hot keys are salted
    with a hash of ``spread_by`` (columns that identify a row), and only the lookup rows for those
    keys are replicated, once per salt bucket. The salt does not depend on row order, so
    partitioning is deterministic across task retries. If the lookup table is a :class:`SizedFrame`
    whose partitions fit in memory, a shuffle hash join avoids the sort of a sort-merge join.

    ``how`` is ``inner`` or ``left``. ``key_counts`` is an optional precomputed :func:`count_by` of ``rows``;
    it only needs to contain the frequent keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    left_df = _rows_of(rows)
    right_df = _rows_of(lookup_table)
    join_keys, temp_cols = list(keys), []
    if isinstance(lookup_table, SizedFrame) and lookup_table.fits_broadcast:
        right_df = F.broadcast(right_df)
    elif isinstance(rows, SizedFrame) and rows.fits_broadcast and how == "inner":
        left_df = F.broadcast(left_df)
    else:
        hot_keys_df = _find_hot_keys(
            count_by(left_df, keys, "_rows") if key_counts is None else key_counts, keys
        )
        left_df = _with_salt_bucket_count(left_df, hot_keys_df, keys).withColumn(
            "_piece", F.pmod(F.xxhash64(*spread_by), F.col("_piece"))
        )
        right_df = _with_salt_bucket_count(right_df, hot_keys_df, keys).withColumn(
            "_piece", F.expr("explode(sequence(0L, _piece - 1))")
        )
        if isinstance(lookup_table, SizedFrame) and lookup_table.fits_hash_join:
            right_df = right_df.hint("shuffle_hash")
        join_keys, temp_cols = [*keys, "_piece"], ["_piece"]
    key_aliases = {name: f"_looked_up_{name}" for name in join_keys}
    join_conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(name) == F.col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values(), *temp_cols)


def add_group_counts(
    rows: DataFrame, groups: GroupingKeys, *, spread_by: Sequence[str]
) -> DataFrame:
    """For each name in ``groups``, add a column counting the rows that share its grouping keys. Nulls compare equal.

    Only duplicate keys are joined back; all other rows default to 1. When most keys are rare, as
    with owners, only a fraction of the counts is transferred. A group whose keys are a superset of
    another's is counted within that group, so the rows are shuffled at most once for both.
    """
    subgroups = _find_subgroups(groups)
    count_jobs = {
        name: partial(_filter_duplicate_keys, count_by(rows, groups[name], name))
        for name in subgroups
    }
    result_df = rows
    for name, counts in run_concurrently(rows.sparkSession, count_jobs).items():
        if counts.fits_broadcast:
            # A row whose group key is unique is also unique in every subgroup.
            duplicates_df = _join_counts(rows, counts, spread_by, how="inner")
            result_df = _join_subgroup_counts(
                _join_counts(result_df, counts, spread_by),
                duplicates_df,
                subgroups[name],
                spread_by,
            )
        elif subgroups[name]:
            result_df = _count_in_one_shuffle(
                result_df, rows, counts, subgroups[name], spread_by
            )
        else:
            result_df = _join_counts_broadcasting_frequent_keys(
                result_df, counts, spread_by
            )
    return result_df.select(*map(quoted, rows.columns), *groups).fillna(1, list(groups))


def _find_subgroups(groups: GroupingKeys) -> dict[str, GroupingKeys]:
    """Map each of the coarsest groups to its subgroups, whose keys are a superset of its own."""
    subgroups_by_parent: dict[str, dict[str, Sequence[str]]] = {}
    for name, keys in sorted(groups.items(), key=lambda group: len(group[1])):
        parent = next(
            (
                candidate
                for candidate in subgroups_by_parent
                if set(groups[candidate]) <= set(keys)
            ),
            None,
        )
        if parent is None:
            subgroups_by_parent[name] = {}
        else:
            subgroups_by_parent[parent][name] = keys
    return subgroups_by_parent


def _filter_duplicate_keys(counts: DataFrame) -> SizedFrame:
    """Return the rows of a :func:`count_by` result whose count is greater than one."""
    *keys, count_col = counts.columns
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    return checkpoint_and_measure(
        counts.filter(F.col(count_col) > 1),
        with_null=F.count_if(has_null_key),
        total=F.sum(count_col),
    )


def _join_counts(
    rows: DataFrame, counts: SizedFrame, spread_by: Sequence[str], how: str = "left"
) -> DataFrame:
    keys = counts.rows.columns[:-1]
    has_null_key = counts.figures["with_null"] > 0
    return lookup_join(
        rows,
        counts,
        keys,
        spread_by=spread_by,
        how=how,
        match_nulls=has_null_key,
        key_counts=counts.rows,
    )


def _join_counts_broadcasting_frequent_keys(
    rows: DataFrame, counts: SizedFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Like :func:`_join_counts`, but broadcast the counts of the most frequent keys to avoid shuffling their rows."""
    count_col = counts.rows.columns[-1]
    is_frequent = _is_frequent_key(counts.rows)
    frequent_counts = _filter_duplicate_keys(counts.rows.filter(is_frequent))
    meets_min_share = (
        frequent_counts.n_rows
        and frequent_counts.figures["total"]
        >= _MIN_FREQUENT_KEY_SHARE * counts.figures["total"]
    )
    if not (meets_min_share and frequent_counts.fits_broadcast):
        return _join_counts(rows, counts, spread_by)
    joined_df = _join_counts(rows, frequent_counts, spread_by)
    unmatched_df = joined_df.filter(F.isnull(count_col)).drop(count_col)
    remaining_counts = replace(counts, rows=counts.rows.filter(~is_frequent))
    return joined_df.filter(F.isnotnull(count_col)).unionByName(
        _join_counts(unmatched_df, remaining_counts, spread_by)
    )


def _is_frequent_key(counts: DataFrame) -> Column:
    """Return a predicate for the most frequent keys in ``counts``. The cutoff is a power of two to avoid a sort."""
    log2_bucket = F.floor(F.log2(counts.columns[-1]))
    histogram = sorted(counts.groupBy(log2_bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(n for _, n in histogram)
    return log2_bucket.isin(
        [
            bucket
            for (bucket, _), n in zip(histogram, cumulative_counts)
            if n <= _MAX_COMMON_KEYS
        ]
    )


def _join_subgroup_counts(
    rows: DataFrame,
    source: DataFrame,
    subgroups: GroupingKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Count each subgroup's duplicate keys in ``source`` and join the counts onto ``rows``."""
    for name, keys in subgroups.items():
        rows = _join_counts(
            rows, _filter_duplicate_keys(count_by(source, keys, name)), spread_by
        )
    return rows


def _count_in_one_shuffle(
    rows: DataFrame,
    source: DataFrame,
    counts: SizedFrame,
    subgroups: GroupingKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Partition ``rows`` by the keys of ``counts`` and add group and subgroup counts with window functions.

    A hot key would overload one task, so its rows get their counts from a lookup join instead. Those counts come
    from ``source``, which is ``rows`` before any joins.
    """
    *keys, count_col = counts.rows.columns
    hot_keys = checkpoint_and_measure(_find_hot_keys(counts.rows, keys))
    if not hot_keys.n_rows:
        return _count_over_windows(rows, keys, count_col, subgroups)
    hot_df, remaining_df = _split_by_hot_keys(rows, hot_keys.rows, keys)
    hot_counts_df, hot_source_df = (
        _split_by_hot_keys(df, hot_keys.rows, keys)[0] for df in (counts.rows, source)
    )
    joined_df = _join_counts(hot_df, _filter_duplicate_keys(hot_counts_df), spread_by)
    joined_df = _join_subgroup_counts(joined_df, hot_source_df, subgroups, spread_by)
    return joined_df.unionByName(
        _count_over_windows(remaining_df, keys, count_col, subgroups)
    )


def _count_over_windows(
    rows: DataFrame, keys: Sequence[str], name: str, subgroups: GroupingKeys
) -> DataFrame:
    """Count each subgroup as the rows tied on its columns within a key. The group count reuses the first one's sort."""
    peer_window = Window.partitionBy(*keys).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    windows = {
        subgroup: peer_window.orderBy(*columns)
        for subgroup, columns in subgroups.items()
    }
    windows[name] = next(iter(windows.values())).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {column: F.count("*").over(window) for column, window in windows.items()}
    )


def _rows_of(frame: DataFrame | SizedFrame) -> DataFrame:
    return frame.rows if isinstance(frame, SizedFrame) else frame


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each hot key. Keys whose hashes collide share a bucket count."""
    row_count = F.col(key_counts.columns[-1])
    rows_per_bucket = get_hot_key_threshold(key_counts.sparkSession)
    return (
        key_counts.filter(row_count > rows_per_bucket)
        .select(
            F.xxhash64(*keys).alias("_key_hash"),
            F.ceil(row_count / rows_per_bucket).alias("_piece"),
        )
        .orderBy(F.desc("_piece"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
        .groupBy("_key_hash")
        .agg(F.least(F.max("_piece"), F.lit(_MAX_SALT_BUCKETS)).alias("_piece"))
    )


def _with_salt_bucket_count(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_piece``, the number of salt buckets for each row's key."""
    joined_df = df.withColumn("_key_hash", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys_df), "_key_hash", "left"
    )
    return joined_df.drop("_key_hash").withColumn(
        "_piece", F.coalesce("_piece", F.lit(1))
    )


def _split_by_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    annotated_df = _with_salt_bucket_count(df, hot_keys_df, keys)
    is_hot = F.col("_piece") > 1
    return annotated_df.filter(is_hot).drop("_piece"), annotated_df.filter(
        ~is_hot
    ).drop("_piece")
