"""Replaces PII and secrets with surrogates, using only DataFrame operations.

Texts with a mention are split into segments, each holding plain text and the mention that follows
it. Every distinct entity in the corpus is assigned a surrogate, which is then formatted to match
each mention that it replaces. Texts without a mention pass through without being shuffled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.llm.entities import (
    GIVEN_NAMES,
    ENTITY_TYPES,
    TITLES,
    GivenNames,
    EntityType,
    has_entity,
    mention_pattern,
    sql_array,
)
from mastwatch.llm.rows import salted_join_groups
from mastwatch.llm.surrogates import assign_surrogates, match_case
from mastwatch.session import materialize_as_parquet

_NO_ENTITIES = (
    "cast(array() AS array<struct<kind: string, start: bigint, end: bigint>>)"
)
_ENTITY_KEY = "concat(kind, ':', value)"
_SEPARATOR = "'[^A-Z0-9]'"
_NORMALISED_VALUE_EXPRS = {
    "compact": f"regexp_replace(body, {_SEPARATOR}, '')",
    "caseless": "lower(body)",
    "exact": "body",
}


def pseudonymise_pii(
    documents: DataFrame,
    key: bytes | None = None,
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Pseudonymise names, email and network addresses, phone and account numbers, and secrets.

    Returns ``doc_id``, the new ``text``, ``n_entities``, and ``entities``: the ``kind``, ``start``
    and ``end`` of each surrogate, as 0-based character offsets. Original values are not returned,
    but remain in the shared directory until the application ends, so secure it like the input.

    Entities map one-to-one to surrogates across all documents and formats. Surrogates preserve
    gender, script and layout, and have valid check digits. Card and bank numbers that fail their
    checksum are left unchanged. Null texts, empty texts and duplicate rows are preserved.

    Reruns with the same ``key`` give the same result. The key appears in Spark query plans, so keep
    their logs private. If omitted, it is derived from the texts and is only as secret as they are.
    """
    texts = documents.select("doc_id", "text")
    may_contain_pii = F.expr(f"coalesce({has_entity('text', given_names)}, false)")
    segments = materialize_as_parquet(
        _classify_mentions(
            _split_at_mentions(texts.filter(may_contain_pii), given_names), given_names
        ),
        "pii",
    )
    mentions = segments.filter("kind IS NOT NULL").select(
        "*", *named_columns(entity=_ENTITY_KEY)
    )
    agg_exprs = named_columns(members="count(*)", gender="min(gender)")
    entities = materialize_as_parquet(
        mentions.groupBy("kind", "value").agg(*agg_exprs), "entities"
    )

    surrogates = assign_surrogates(entities, key or _derive_key(segments), given_names)
    surrogates = surrogates.join(entities, ["kind", "value"])
    surrogates = materialize_as_parquet(
        surrogates.select(*named_columns(entity=_ENTITY_KEY), "surrogate", "members")
    )
    replaced = salted_join_groups(mentions, surrogates, "entity", "row_id")
    replaced = replaced.withColumn(
        "mention", F.expr(f"concat(head, {_format_surrogate()}, tail)")
    )

    segment_columns = ("row_id", "doc_id", "place", "gap", "mention", "kind")
    rewritten = _reassemble_documents(
        replaced.select(*segment_columns).union(
            segments.filter("kind IS NULL").select(*segment_columns)
        )
    )
    unchanged = texts.filter(~may_contain_pii).select(
        "*", *named_columns(entities=_NO_ENTITIES)
    )
    return unchanged.union(rewritten).select(
        "doc_id",
        "text",
        *named_columns(n_entities="bigint(size(entities))"),
        "entities",
    )


def _split_at_mentions(texts: DataFrame, given_names: GivenNames) -> DataFrame:
    """Split texts into segments of a ``gap`` and the next ``mention``. The last has only a gap."""
    with_pattern = texts.select(
        "*",
        *named_columns(
            row_id="monotonically_increasing_id()",
            sought=mention_pattern("text", given_names),
        ),
    )
    split_columns = named_columns(
        gaps="split(text, sought, -1)", mentions="regexp_extract_all(text, sought, 0)"
    )
    segment_lambda = """(gap, i) -> struct(
        gap, get(mentions, i) AS mention, get(gaps, i + 1) = ' ' AND i + 2 < size(gaps) AS leads)"""
    return (
        with_pattern.select("row_id", "doc_id", *split_columns)
        .select(
            "row_id",
            "doc_id",
            *named_columns(pieces=f"transform(gaps, {segment_lambda})"),
        )
        .selectExpr("row_id", "doc_id", "posexplode_outer(pieces) AS (place, piece)")
        .select("row_id", "doc_id", "place", "piece.*")
        .toDF("row_id", "doc_id", "place", "gap", "mention", "leads")
    )


def _case_by_entity_type(build_expr: Callable[[EntityType], str]) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {build_expr(entity_type)}"
        for name, entity_type in ENTITY_TYPES.items()
    )
    return f"CASE kind {cases} END"


def _classify_mentions(segments: DataFrame, given_names: GivenNames) -> DataFrame:
    """Add each mention's ``kind``, ``head``, ``body``, ``tail``, ``value`` and ``gender``.

    Gender is inferred for known given names, and for names between a title and another name.
    """
    kind_cases = " ".join(
        f"WHEN mention RLIKE r'^(?:{k.pattern})$' THEN '{n}'"
        for n, k in ENTITY_TYPES.items()
    )
    given_name_cases = " ".join(
        f"WHEN array_contains({sql_array([n.lower() for n in names])}, lower(mention)) "
        f"THEN '{gender}'"
        for (_, gender), names in given_names.items()
    )
    title_cases = " ".join(
        rf"WHEN right(gap, 16) RLIKE r'(?<!\p{{L}})(?:{'|'.join(titles)})\.? $' THEN '{gender}'"
        for gender, titles in TITLES.items()
        if gender
    )
    tail_expr = _case_by_entity_type(
        lambda entity_type: f"regexp_extract(mention, r'{entity_type.tail}$', 0)"
    )
    column_exprs = [
        ("kind", f"CASE {kind_cases} END"),
        (
            "gender",
            f"CASE WHEN kind != 'name' THEN string(NULL) {given_name_cases} END",
        ),
        (
            "head",
            _case_by_entity_type(
                lambda entity_type: f"regexp_extract(mention, r'^{entity_type.head}', 0)"
            ),
        ),
        ("tail", f"if(gender IS NULL, {tail_expr}, '')"),
        (
            "body",
            "substr(mention, length(head) + 1, length(mention) - length(head || tail))",
        ),
        (
            "value",
            _case_by_entity_type(
                lambda entity_type: _NORMALISED_VALUE_EXPRS[entity_type.form]
            ),
        ),
        (
            "kind",
            f"if({_case_by_entity_type(lambda entity_type: entity_type.check)}, kind, NULL)",
        ),
        ("leads", "leads AND kind = 'name' AND tail = ''"),
        ("gender", f"coalesce(gender, if(leads, CASE {title_cases} END, NULL))"),
    ]
    for name, expression in column_exprs:
        segments = segments.withColumn(name, F.expr(expression))
    return segments.drop("leads")


def _derive_key(segments: DataFrame) -> bytes:
    checksum_exprs = [
        f"sum(cast(xxhash64({seed}, gap, mention) AS decimal(20)))" for seed in range(4)
    ]
    return repr(tuple(segments.selectExpr(*checksum_exprs).first())).encode()


def _format_surrogate() -> str:
    """Build SQL that formats ``surrogate`` with the separators and case of the mention's ``body``."""

    def count_alphanumeric(text_expr: str) -> str:
        return f"length(regexp_replace({text_expr}, {_SEPARATOR}, ''))"

    position_expr = count_alphanumeric("left(body, i + 1)")
    char_lambda = (
        f"(c, i) -> if(c RLIKE {_SEPARATOR}, c, substr(surrogate, {position_expr}, 1))"
    )
    with_separators = f"array_join(transform(split(body, ''), {char_lambda}), '')"
    format_exprs = {
        "compact": f"concat({with_separators}, substr(surrogate, {count_alphanumeric('body')} + 1))",
        "caseless": match_case("body", "surrogate"),
        "exact": "surrogate",
    }
    return f"""CASE
        WHEN kind != 'name' THEN {_case_by_entity_type(lambda entity_type: format_exprs[entity_type.form])}
        WHEN body = upper(body) THEN upper(surrogate)
        ELSE replace(initcap(replace(surrogate, '-', ' ')), ' ', '-') END"""


def _reassemble_documents(segments: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("row_id").orderBy("place")
    span_expr = "struct(kind, `end` - length(mention) AS start, `end`)"
    segment_expr = (
        f"struct(place, concat_ws('', gap, mention) AS text, {span_expr} AS span)"
    )
    return (
        segments.withColumn(
            "end",
            F.sum(F.length(F.concat_ws("", "gap", "mention"))).over(cumulative_window),
        )
        .groupBy("row_id", "doc_id")
        .agg(*named_columns(pieces=f"sort_array(collect_list({segment_expr}))"))
        .selectExpr(
            "doc_id",
            "array_join(pieces.text, '') AS text",
            "filter(pieces.span, span -> span.kind IS NOT NULL) AS entities",
        )
    )
