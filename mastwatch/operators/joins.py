"""Many-to-one joins that handle heavily skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from mastwatch.functions import named_columns
from mastwatch.session import checkpoint_df

BROADCAST_LIMIT_KEY = "spark.mastwatch.broadcastLimitBytes"

_SALT_COLUMN = "_salt"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
_FIELD_BYTES = 16
_HOT_KEY_SHARE = 0.001
_MAX_SALTS = 1024
_STREAM_SALTS = 32


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows and check their estimated size is below ``spark.mastwatch.broadcastLimitBytes``."""
    limit = _broadcast_limit(rows)
    row_bytes = " + ".join(map(_estimate_field_bytes, rows.schema))
    return rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] < limit


class KeySalter:
    """Salts hot keys on the large side of a join to distribute them across tasks.

    Hot keys are detected and counted in bounded memory, then salted in proportion to their row
    counts. A stream can't be profiled in advance, so all of its keys are salted. The salt is derived
    from the input partition ID, which distributes even identical rows and is stable on task retry.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self.keys = [*keys, _SALT_COLUMN]
        self._salts = (
            F.lit(_STREAM_SALTS) if facts.isStreaming else _salts_per_key(facts, keys)
        )

    def split(self, facts: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row one of its key's salt values."""
        return facts.withColumn(_SALT_COLUMN, F.spark_partition_id() % self._salts)

    def join(
        self, salted_facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Sort-merge join salted facts to a dimension, replicating its rows once per salt value."""
        salted_dimension = dimension.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts - 1))
        )
        return salted_facts.join(salted_dimension.hint("merge"), self.keys, how).drop(
            _SALT_COLUMN
        )


class LookupTable:
    """A table with one row per key, checkpointed and sized once for reuse across joins.

    Uses a broadcast join if the table is small enough, and a salted shuffle join otherwise.
    """

    def __init__(self, dimension: DataFrame, keys: Sequence[str]):
        self.rows = checkpoint_df(dimension)
        self._keys = list(keys)
        self._is_small = fits_broadcast(self.rows)

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join facts to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._is_small:
            return facts.join(F.broadcast(self.rows), self._keys, how)
        salter = KeySalter(facts, self._keys)
        return salter.join(salter.split(facts), self.rows, how)


class DuplicateKeyFilter:
    """A Bloom-style filter of duplicate keys, so that only potential duplicates need a shuffle.

    Duplicates are detected by key hash and stored in a bitmap that fits the broadcast limit
    regardless of their number. False positives increase as the bitmap fills, but there are no
    false negatives.
    """

    def __init__(self, rows: DataFrame, key: str):
        num_words = max(1, _broadcast_limit(rows) // (2 * _FIELD_BYTES))
        self._digest = named_columns(_digest=f"xxhash64(`{key}`)")
        self._word = f"pmod(shiftright(_digest, 6), {num_words})"
        self._bit = "shiftleft(1L, int(_digest & 63))"
        duplicate_hashes = rows.groupBy(*self._digest).count().filter("count > 1")
        self._bitmap = checkpoint_df(
            duplicate_hashes.groupBy(*named_columns(_word=self._word)).agg(
                *named_columns(_bits=f"bit_or({self._bit})")
            )
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those with a guaranteed unique key and potential duplicates."""
        with_bitmap = rows.select("*", *self._digest).join(
            F.broadcast(self._bitmap), F.expr(f"{self._word} = _word"), "left"
        )
        is_unique = F.expr(f"coalesce(_bits, 0) & {self._bit} = 0")
        unique_rows = with_bitmap.filter(is_unique)
        potential_duplicates = with_bitmap.filter(~is_unique)
        return unique_rows.select(*rows.columns), potential_duplicates.select(
            *rows.columns
        )


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_field_bytes(field: StructField) -> str:
    """Return SQL that conservatively estimates a value's size in bytes in a broadcast table."""
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{_FIELD_BYTES} + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return (
            f"{_FIELD_BYTES} + 4L * coalesce(octet_length(to_json(`{field.name}`)), 0)"
        )
    return str(_FIELD_BYTES)


def _salts_per_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count, sized so no salt bucket exceeds half an average partition."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_hashes = facts.selectExpr(f"{hash_sql} AS digest")
    candidates = key_hashes.freqItems(["digest"], _HOT_KEY_SHARE).first()[0]
    candidates_sql = ", ".join(f"{candidate}L" for candidate in candidates) or "NULL"
    candidate = F.expr(f"if(digest IN ({candidates_sql}), digest, NULL)")
    counts = dict(key_hashes.groupBy(candidate).count().collect())
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = sum(counts.values()) / min(2 * num_partitions, _MAX_SALTS)
    hot_key_salts = {
        key: math.ceil(n / rows_per_salt)
        for key, n in counts.items()
        if key is not None and n > rows_per_salt
    }
    if not hot_key_salts:
        return F.lit(1)
    map_entries_sql = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in hot_key_salts.items()
    )
    is_hot = f"{hash_sql} IN ({', '.join(f'{key}L' for key in hot_key_salts)})"
    return F.expr(f"if({is_hot}, map({map_entries_sql})[{hash_sql}], 1)")
