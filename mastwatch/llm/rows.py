"""Joins between documents and narrow metadata tables that shuffle as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.llm.tasks import small_batches
from mastwatch.session import materialize_as_parquet

DOCUMENT_KEY = "struct(doc_id, text_hash)"

_BITMAP_WORDS_CONF = "spark.mastwatch.sieveWords"
_DEFAULT_BITMAP_WORDS = 2**20
_ROWS_PER_SALT = 256
_MAX_SALTED_GROUPS = 2**16


def select_keyed_text(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` (null becomes empty) and any extra columns."""
    return documents.select(
        "doc_id",
        *named_columns(text_hash="xxhash64(text)", text="coalesce(text, '')"),
        *extra_cols,
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack each document into ``key`` and ``row`` structs to avoid column name collisions."""
    key = "struct(doc_id, xxhash64(text) AS text_hash)"
    return documents.select(*named_columns(key=key, row="struct(*)"))


def with_bitmap_membership(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``maybe_listed``, which is false only if the row's key is definitely not in ``keys_df``.

    The keys are hashed into a bitmap, so the broadcast has at most ``spark.mastwatch.sieveWords``
    rows of 64 bits, regardless of the number of keys. A fuller bitmap only adds false positives.
    """
    num_words = int(
        df.sparkSession.conf.get(_BITMAP_WORDS_CONF, str(_DEFAULT_BITMAP_WORDS))
    )
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {num_words})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = keys_df.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bit_mask})")
    )
    return (
        df.join(F.broadcast(bitmap), F.expr(f"{word_index} = _word"), "left")
        .withColumn("maybe_listed", F.expr(f"coalesce(_bits, 0) & {bit_mask} != 0"))
        .drop("_word", "_bits")
    )


def compute_salt_counts(groups: DataFrame, key: str) -> DataFrame:
    """Compute the number of ``salts`` for each large group from its ``members`` count.

    The result has a broadcast hint and is limited to the 65,536 largest groups. Any group beyond
    that limit holds less than 1/65,536 of all rows and is left unsalted.
    """
    num_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_groups = groups.filter(f"members > {_ROWS_PER_SALT}").select(key, "members")
    top_groups = large_groups.orderBy(F.desc("members"), key).limit(_MAX_SALTED_GROUPS)
    num_salts = f"int(least(ceil(members / {_ROWS_PER_SALT}), {num_partitions}))"
    return F.broadcast(top_groups.select(key, *named_columns(salts=num_salts)))


def salt_expr(column: str) -> str:
    """Return SQL for a salt below ``salts``. Hashing the partition ID spreads identical rows too."""
    return f"int(pmod(xxhash64({column}, spark_partition_id()), coalesce(salts, 1)))"


def salted_join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Join rows to their group's summary, salting large groups to avoid skew.

    ``groups`` has one row per key, with its size in ``members``, which is dropped from the result.
    """
    salt_counts = compute_salt_counts(groups, join_key)
    all_salts = F.expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    salted_df = df.join(salt_counts, join_key, "left").withColumn(
        "salt", F.expr(salt_expr(salt_by))
    )
    replicated_groups = groups.join(salt_counts, join_key, "left").withColumn(
        "salt", all_salts
    )
    summaries = replicated_groups.drop("salts", "members").hint("merge")
    return salted_df.drop("salts").join(summaries, [join_key, "salt"]).drop("salt")


def fetch_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each ``key`` to its document's ``row``, prefiltering to avoid shuffling the others."""
    candidates = (
        with_bitmap_membership(pack_documents(documents), keys_df, "key")
        .filter("maybe_listed")
        .drop("maybe_listed")
    )
    return candidates.join(keys_df.hint("shuffle_hash"), "key")


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, with all their columns.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept`` for every input row. If rows with the
    same ID and text have conflicting decisions, one of them is kept. Only documents with the less
    common decision are shuffled for the join; the rest are kept or dropped map-side.
    """
    keep_mode = "CASE WHEN bool_and(kept) THEN 'all' WHEN bool_or(kept) THEN 'one' ELSE 'none' END"
    with small_batches(documents.sparkSession):
        modes_df = materialize_as_parquet(
            decisions.groupBy(*named_columns(key=DOCUMENT_KEY)).agg(
                *named_columns(fate=keep_mode)
            ),
            "fates",
        )
    mode_counts = dict(modes_df.groupBy("fate").count().collect())
    default_mode = max("none", "all", key=lambda mode: mode_counts.get(mode, 0))
    exceptions_df = modes_df.filter(F.col("fate") != default_mode)

    if default_mode == "all":
        flagged_df = with_bitmap_membership(
            pack_documents(documents), exceptions_df, "key"
        )
        false_positives_df = flagged_df.filter("maybe_listed").join(
            exceptions_df.hint("shuffle_hash"), "key", "anti"
        )
        result_df = (
            flagged_df.filter("NOT maybe_listed")
            .select("row")
            .union(false_positives_df.select("row"))
        )
    else:
        result_df = fetch_documents(documents, modes_df.filter("fate = 'all'")).select(
            "row"
        )
    if "one" in mode_counts:
        duplicates_df = fetch_documents(documents, modes_df.filter("fate = 'one'"))
        result_df = result_df.union(duplicates_df.dropDuplicates(["key"]).select("row"))
    return result_df.select("row.*")
