"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    forall,
    getbit,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from docloom.frames import collect_to_local_df, materialize
from docloom.functions.sql_text import identifier
from docloom.session import new_scratch_path, generate_unique_name
from docloom.sources.tables import read_table

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICES_PER_TASK = 4

# Salted joins use one salt per ROWS_PER_SALT rows of a key. Keys outside the top MAX_HOT_KEYS cause negligible skew.
ROWS_PER_SALT = 500
MAX_HOT_KEYS = 10_000

# Size of the bitmap used to prefilter join candidates. It is broadcast as at most one row per 64 bits.
SIEVE_BITS = 1 << 24

# Applied while materializing a step. Full texts make Arrow batches large, and the JVM and Python each hold several
# copies of a batch.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(identifier(name))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes, which Spark tolerates but Python rejects, with the replacement character."""
    return make_valid_utf8(text.cast("string"))


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(column(text), lit(WORD_PATTERN)), lit(0)).cast("long")


def is_valid_vector(vector: Column) -> Column:
    """Check that all components of a vector are finite and at least one is nonzero."""
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return vector.isNotNull() & all_finite & exists(vector, lambda value: value != 0)


def make_unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_to_scratch(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to a new table in shared scratch space, or in ``scratch_dir``, and read it back.

    The table survives executor loss and freezes any partition-dependent values. Upstream shuffle files are cleaned up
    immediately, so a pipeline's peak disk usage is that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir}/{generate_unique_name()}"
        if scratch_dir
        else new_scratch_path(spark, "corpus")
    )
    with _settings(spark, _STEP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return read_table(spark, path, df.schema)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in values.items():
            previous = spark.conf.get(key, None)
            stack.callback(
                partial(spark.conf.unset, key)
                if previous is None
                else partial(spark.conf.set, key, previous)
            )
            spark.conf.set(key, value)
        yield


def join_lookup(rows: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, which must have at most one row per key.

    Each keyword maps a join key in ``lookup_df`` to an expression over ``rows``. The join is null-safe.
    Non-key lookup columns replace existing columns of the same name; all other columns are unchanged.
    """
    key_col = make_unique_column_name(rows, "key")
    match_col = make_unique_column_name(rows, "found")
    value_cols = [name for name in lookup_df.columns if name not in keys]
    packed_df = lookup_df.select(
        struct(*keys).alias(key_col), struct(*value_cols).alias(match_col)
    )
    join_key = struct(*(value.alias(name) for name, value in keys.items()))
    joined_df = rows.join(packed_df, join_key == col(key_col), "left")
    return joined_df.withColumns(
        {name: col(match_col)[name] for name in value_cols}
    ).drop(key_col, match_col)


def join_sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, **keys: Column
) -> DataFrame:
    """Run :func:`join_lookup` against a materialized table, prefiltering to avoid shuffling wide unmatched rows.

    The lookup keys are hashed into a fixed-size bitmap, and only rows whose bit is set are joined. A saturated bitmap
    affects performance but not correctness. ``rows`` is scanned twice and must not change between scans.
    """

    def get_bit_position(*values: Column | str) -> tuple[Column, Column]:
        position = pmod(xxhash64(*values), lit(SIEVE_BITS)).cast("int")
        return shiftright(position, 6), position % 64

    block_col = make_unique_column_name(rows, "block")
    bits_col = make_unique_column_name(rows, "bits")
    lookup_block, lookup_bit = get_bit_position(*keys)
    mask = call_function("shiftleft", lit(1).cast("long"), lookup_bit)
    bitmap_df = broadcast(
        lookup_df.groupBy(lookup_block.alias(block_col)).agg(
            bit_or(mask).alias(bits_col)
        )
    )
    row_block, row_bit = get_bit_position(
        *(value.cast(lookup_df.schema[name].dataType) for name, value in keys.items())
    )
    may_match = (row_block == col(block_col)) & (getbit(bits_col, row_bit) == 1)
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in lookup_df.schema
        if field.name not in keys
    }
    unmatched_df = rows.join(bitmap_df, may_match, "anti").withColumns(null_cols)
    return join_lookup(
        rows.join(bitmap_df, may_match, "semi"), lookup_df, **keys
    ).union(unmatched_df)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table, salting hot keys to reduce skew.

    ``lookup_df`` must have one row per key and a ``uses`` column with that key's frequency in ``rows``.
    The salt is derived from the input partition ID, which is stable across retries.
    """
    num_salts = least(
        ceil(col("uses") / ROWS_PER_SALT), lit(get_shuffle_partitions(rows))
    ).alias("_salts")
    hot_keys_df = collect_to_local_df(
        _get_hot_keys(lookup_df, keys).select(*keys, num_salts)
    )
    lookup_df = lookup_df.drop("uses")
    if hot_keys_df.isEmpty():
        return rows.join(lookup_df, keys, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(broadcast(hot_keys_df), keys, "left").selectExpr(
            "* EXCEPT (_salts)", f"{salt_expr} AS _salt"
        )

    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return (
        add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _get_hot_keys(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        counts_df.filter(col("uses") > ROWS_PER_SALT)
        .orderBy(desc("uses"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def add_group_offsets(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size_col: str,
    name: str,
) -> DataFrame:
    """Add a column ``name`` with the exclusive prefix sum of ``size_col`` within each group.

    The first ``order_by`` column must be a 64-bit hash. Its high bits split each group into even slices without
    sampling, regardless of skew. A sentinel row at the start of each slice carries the total of the preceding slices,
    so the rows are shuffled and sorted once, with no join or broadcast. ``rows`` is scanned twice and must not change
    between scans.
    """
    slice_bits = (SLICES_PER_TASK * get_shuffle_partitions(rows) - 1).bit_length()
    sliced_df = rows.withColumn("_slice", shiftright(order_by[0], 64 - slice_bits))
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = sliced_df.groupBy(*keys, "_slice").agg(F.sum(size_col).alias(size_col))
    sentinels_df = totals_df.withColumns(
        {size_col: F.sum(size_col).over(slice_window), "_leads": lit(True)}
    )
    row_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc("_leads"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_df.withColumn("_leads", lit(False))
        .unionByName(sentinels_df, allowMissingColumns=True)
        .withColumn(name, coalesce(F.sum(size_col).over(row_window), lit(0)))
        .filter("NOT _leads")
        .drop("_slice", "_leads")
    )


def rehash_hot_keys(
    rows: DataFrame, hash_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rehash rows with a very frequent ``hash_col`` value, which would otherwise skew a single slice.

    Rows with the same hash and ``keys`` are interchangeable. The set of new hashes assigned to them depends only on
    their count, not on partitioning. All other rows are unchanged.
    """
    hot_keys_df = collect_to_local_df(
        _get_hot_keys(
            rows.groupBy(hash_col).agg(F.count("*").alias("uses")), [hash_col]
        ).select(hash_col)
    )
    if hot_keys_df.isEmpty():
        return rows
    ranking_cols = {
        "_lot": xxhash64(monotonically_increasing_id()),
        "_one": lit(1).cast("long"),
    }
    skewed_df = materialize(
        rows.join(broadcast(hot_keys_df), hash_col, "semi").withColumns(ranking_cols)
    )
    ranked_df = add_group_offsets(
        skewed_df, [hash_col, *keys], ["_lot"], "_one", "_rank"
    )
    rehashed_df = materialize(
        ranked_df.withColumn(hash_col, xxhash64(hash_col, "_rank")).drop(
            *ranking_cols, "_rank"
        )
    )
    return rows.join(broadcast(hot_keys_df), hash_col, "anti").unionByName(rehashed_df)
