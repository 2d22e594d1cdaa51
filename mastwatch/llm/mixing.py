"""Mixes sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, one epoch after another. A document's virtual
finish time is its queue's cumulative word count, including the document, divided by the source's
target. Sorting by that time keeps the sources in proportion throughout the stream, so it can be
truncated at the budget. Both sorts are range-partitioned, so neither a source nor the global
ordering is confined to a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.llm.rows import DOCUMENT_KEY, select_keyed_text, pack_documents
from mastwatch.operators.joins import LookupTable
from mastwatch.operators.ordering import running_totals
from mastwatch.session import checkpoint_df, materialize_as_parquet

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"

# Unlike the source column, this key is never null, and it sorts a null source last.
_SOURCE_SORT_KEY = "struct(source IS NULL AS unnamed, source)"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``sizes`` has every input row with its ``size``, ``source_size`` and the source's ``target``.
    ``schedule`` has one row per sampled document and ``epoch``, with its 1-based ``position``.
    """

    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's sizes, words ``taken`` across epochs, and number of ``copies``."""
        copy_counts = self.schedule.groupBy("row_id").agg(
            *named_columns(copies="count(*)")
        )
        return self.sizes.join(copy_counts, "row_id", "left").select(
            *("doc_id", "size", "source_size", "target"),
            *named_columns(
                taken="size * zeroifnull(copies)", copies="zeroifnull(copies)"
            ),
            "queue.source",
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row for each time a document is sampled.

        Adds ``mix_position`` and ``mix_epoch``, replacing any existing columns with those names.
        """
        schedule = self.schedule.select(
            *named_columns(
                key=DOCUMENT_KEY, mix_position="position", mix_epoch="epoch"
            ),
            "queue",
        )
        rows = (
            pack_documents(documents)
            .select("*", "row.source")
            .select("*", *named_columns(queue=_SOURCE_SORT_KEY))
        )
        sampled = rows.join(schedule.hint("shuffle_hash"), ["key", "queue"])
        duplicate_keys = (
            self.sizes.groupBy("doc_id", "text_hash", "queue")
            .count()
            .filter("count > 1")
        )
        if not duplicate_keys.isEmpty():
            sampled = sampled.dropDuplicates(["mix_position"])
        mix_columns = ("mix_position", "mix_epoch")
        input_columns = [
            name for name in documents.columns if name.lower() not in mix_columns
        ]
        return sampled.select(
            *[F.col("row")[name].alias(name) for name in input_columns], *mix_columns
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = documents.select(
        *named_columns(queue=_SOURCE_SORT_KEY, rank="1")
    ).distinct()
    cycle_index = (F.col("rank_through") - 1) % len(cycle)
    weight = F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    return running_totals(sources, [], ["queue"], ["rank"]).select(
        "queue.source", weight
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size_expr: str = WORD_COUNT,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus size. Documents need a ``source`` column.

    ``weights`` has ``source`` and ``weight``, and ``size_expr`` is a SQL expression over ``text``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources by weight. Documents are never split, so a source can miss its target by
    about one document.

    Null is treated as a single source. A source without a positive weight has a target of 0, and
    multiple weights for a source are summed. Texts of size 0 are never sampled. Duplicate rows are
    separate documents. Ties in finish time are broken by source, so the mix is deterministic for
    the same rows and seed.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    document_sizes = select_keyed_text(documents, "source").select(
        *("doc_id", "text_hash"),
        *named_columns(
            queue=_SOURCE_SORT_KEY,
            size=f"bigint({size_expr})",
            row_id="monotonically_increasing_id()",
        ),
    )
    document_sizes = materialize_as_parquet(document_sizes, "mix-sizes")
    sources = checkpoint_df(
        document_sizes.groupBy("queue").agg(*named_columns(source_size="sum(size)"))
    )
    budget = (
        budget_share * sources.selectExpr("zeroifnull(sum(source_size))").first()[0]
    )
    sizes = LookupTable(
        _allocate_targets(sources, weights, budget, max_epochs), ["queue"]
    ).attach(document_sizes)
    return MixPlan(sizes, _build_schedule(sizes, budget, max_epochs, seed))


def _allocate_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget across sources by non-iterative water-filling.

    Sort sources by when they reach their cap. For each one, estimate the words per unit of weight
    assuming that all earlier sources are capped and the rest share the remaining budget. No
    estimate exceeds the true value and one equals it, so the maximum is exact.
    """
    source_weights = weights.groupBy(*named_columns(queue=_SOURCE_SORT_KEY)).agg(
        *named_columns(weight="double(sum(weight))")
    )
    sources = sources.join(source_weights, "queue", "left").select(
        *("queue", "source_size"),
        *named_columns(
            cap=f"source_size * {max_epochs}", weight="greatest(nanvl(weight, 0), 0)"
        ),
    )
    sources = checkpoint_df(sources)
    sort_keys = [F.expr("cap / weight"), "queue"]
    cumulative = running_totals(
        sources.filter("weight > 0"), [], sort_keys, ["cap", "weight"]
    )
    remaining_budget = F.lit(float(budget)) - F.expr("cap_through - cap")
    remaining_weight = F.expr("greatest(weight_total - weight_through, 0) + weight")
    size_per_weight = cumulative.select(
        F.zeroifnull(F.max(remaining_budget / remaining_weight))
    ).first()[0]
    target = F.least(F.col("cap").cast("double"), F.col("weight") * size_per_weight)
    return sources.select("queue", "source_size", target.alias("target"))


def _build_schedule(
    sizes: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    columns = ["row_id", "doc_id", "text_hash", "queue", "epoch", "size"]
    document_epochs = (
        sizes.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.expr(f"explode(sequence(1, {max_epochs}))"))
        .select(
            *columns,
            "target",
            *named_columns(lot=f"xxhash64({seed}L, epoch, doc_id, text_hash)"),
        )
    )
    queued = running_totals(
        document_epochs, ["queue"], ["epoch", "lot", "doc_id", "row_id"], ["size"]
    )
    finish_times = materialize_as_parquet(
        queued.select(
            *columns, *named_columns(finish="size_through / target", one="1")
        ),
        "mix",
    )
    merged = running_totals(finish_times, [], ["finish", "queue"], ["size", "one"])
    within_budget = merged.filter(F.col("size_through") <= float(budget))
    return within_budget.select(
        *columns, "finish", *named_columns(position="one_through")
    )
