"""Build a training mix from raw documents: language ID, deduplication, decontamination, mixing.

Each stage takes the previous stage's output and ``sf_dir``, the directory of the other input
tables. Unused columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.files import Folder
from mastwatch.llm.decontamination import drop_contaminated
from mastwatch.llm.exact_dedup import drop_duplicates
from mastwatch.llm.jaccard_join import drop_near_duplicates
from mastwatch.llm.language_id import drop_unidentified, fit_language_model
from mastwatch.llm.queries import read_table, build_standard_mix
from mastwatch.session import new_work_dir


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop documents with no identified language.

    Texts that are null, empty or contain no letters are dropped. Documents with a null ``lang``
    are still classified.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id (nulls sort lowest)."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, adding ``mix_position`` and ``mix_epoch``.

    Each document appears at most twice. Null sources are grouped as one source, and texts with no
    words are excluded.
    """
    return build_standard_mix(docs).documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared work directory.

    Each output is deleted once the next is written, so at most two copies of the corpus are stored.
    """
    work_dir = Folder(spark, new_work_dir(spark, "corpus"))
    docs = read_table(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        table = work_dir.claim(f"{name}-")
        stage_df.write.parquet(f"{work_dir.path}/{table}")
        if previous_table:
            work_dir.discard(previous_table)
        docs = spark.read.schema(stage_df.schema).parquet(f"{work_dir.path}/{table}")
        previous_table = table
    return docs
