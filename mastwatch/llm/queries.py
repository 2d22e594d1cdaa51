"""Predefined jobs that apply each operator, with production settings, to a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.llm.decontamination import find_contamination
from mastwatch.llm.exact_dedup import find_duplicates
from mastwatch.llm.jaccard_join import find_near_duplicate_clusters
from mastwatch.llm.language_id import fit_language_model, identify_languages
from mastwatch.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from mastwatch.llm.pii import pseudonymise_pii
from mastwatch.llm.quality import fit_quality_model, grade_documents
from mastwatch.llm.token_counts import Vocabulary, count_tokens
from mastwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from mastwatch.session import new_work_dir

SURROGATE_SECRET_CONF = "spark.mastwatch.surrogateSecret"
COUNT_CACHE_CONF = "spark.mastwatch.countCache"

_SOURCE_WEIGHTS = (3, 1, 2)
_TOXICITY_THRESHOLD = 0.7
_VOCABULARY = "word_bpe_49k.json"
_CONTEXT_TOKENS = 2048


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, cycling source weights 3, 1, 2, up to two epochs each."""
    weights = assign_cyclic_weights(documents, _SOURCE_WEIGHTS)
    return mix_sources(documents, weights, budget_share=1.5, max_epochs=2)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    return find_duplicates(read_table(spark, data_dir)).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix takes from each document, and its source's target."""
    return build_standard_mix(read_table(spark, data_dir)).usage()


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of their words to differ."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).drop("text_hash")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text, using ``spark.mastwatch.surrogateSecret`` as the key."""
    secret_key = spark.conf.get(SURROGATE_SECRET_CONF, "").encode()
    return pseudonymise_pii(read_table(spark, data_dir), secret_key or None)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at 0.8 similarity over five-word shingles."""
    return find_near_duplicate_clusters(read_table(spark, data_dir)).drop("text_hash")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir)
    held_out = _is_held_out(fold=2, folds=4)
    model = fit_language_model(documents.filter(~held_out))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a third of the labels."""
    documents = read_table(spark, data_dir)
    held_out = _is_held_out(fold=1, folds=3)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = named_columns(predicted=f"int(score >= {_TOXICITY_THRESHOLD}D)")
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out, "score", *predicted, "terms", "examples")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the cache at ``spark.mastwatch.countCache`` or a new one."""
    cache_path = spark.conf.get(COUNT_CACHE_CONF, None) or new_work_dir(
        spark, "count-cache"
    )
    counts = count_tokens(
        read_table(spark, data_dir), Vocabulary.load(_VOCABULARY), cache_path
    )
    over_limit = named_columns(over_limit=f"n_tokens > {_CONTEXT_TOKENS}")
    return counts.select("doc_id", "n_bytes", "n_tokens", *over_limit)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and top-grade probability, holding out 20% of labels."""
    documents = read_table(spark, data_dir)
    held_out = _is_held_out(fold=0, folds=5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    grades = grade_documents(documents, model)
    return grades.select(
        "doc_id", "kept", "expected_grade", "tail_probability", held_out
    )


JOBS = (
    exact_dedup,
    source_mix,
    decontamination,
    pii_surrogates,
    jaccard_join,
    language_id,
    toxicity,
    token_counts,
    quality_grades,
)


def _is_held_out(fold: int, folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {folds} <=> {fold}").alias("held_out")
