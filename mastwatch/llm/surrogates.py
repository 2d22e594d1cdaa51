"""Assign each entity a synthetic value of the same kind, using only DataFrame operations.

Each candidate is derived from an HMAC of the entity, so it can't be traced back without the key. It
is accepted unless it collides with a real value in the corpus or another entity's surrogate.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.functions import named_columns
from mastwatch.llm.entities import GivenNames, luhn_sum, modulo_97, sql_array
from mastwatch.session import materialize_as_parquet

_ATTEMPTS_PER_LENGTH = 32
_MAX_PASSES = 10
_HMAC_BLOCK_BYTES = 64

# Each character is replaced from the alphabet of the first class it matches. Vowels map to vowels
# so that words remain pronounceable. Letters of other scripts map to Latin ones.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αεηιουωά-ίό-ώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)


def assign_surrogates(
    entities: DataFrame, secret_key: bytes, given_names: GivenNames
) -> DataFrame:
    """Return ``kind``, ``value`` and ``surrogate`` for each entity.

    ``entities`` has one row per distinct ``kind`` and ``value``, plus a ``gender`` column.
    Surrogates are unique within a kind and never equal a real value, except that given names, which
    come from a small pool, may be swapped between people. On a collision the lowest
    ``(attempt, value)`` wins, and unassigned entities retry with twice as many candidates. When a
    format runs out of free values, it is extended with an extra character, a second given name, or
    IPv4 octets of any length.
    """
    pending = entities.select("kind", "value", "gender")
    assignments = []
    reserved = pending.filter("gender IS NULL").selectExpr("kind", "value AS surrogate")
    for pass_index in range(_MAX_PASSES):
        attempts = f"explode(sequence({2**pass_index}, {2 ** (pass_index + 1) - 1}))"
        candidates = _generate_candidates(
            pending.select("*", *named_columns(attempt=attempts)),
            secret_key,
            given_names,
        )
        accepted = (
            candidates.filter("surrogate != value")
            .join(reserved, ["kind", "surrogate"], "anti")
            .groupBy("kind", "surrogate")
            .agg(*named_columns(winner="min(struct(attempt, value))"))
            .groupBy("kind", "winner.value")
            .agg(*named_columns(surrogate="min_by(surrogate, winner.attempt)"))
        )
        assignments.append(materialize_as_parquet(accepted, "surrogates"))
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
        pending = materialize_as_parquet(
            pending.join(assignments[-1], ["kind", "value"], "anti"), "unsettled"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
    raise RuntimeError(
        "some kind of entity has more real values than its format has room for"
    )


def match_case(template: str, text: str) -> str:
    """Return SQL that uppercases ``text`` at each position where ``template`` is uppercase."""
    copy_case = "(old, new) -> if(old != lower(old), upper(new), new)"
    return f"array_join(zip_with(split({template}, ''), split({text}, ''), {copy_case}), '')"


def hmac_sha256(secret_key: bytes, message: str) -> str:
    """Return SQL for the hex-encoded HMAC-SHA256 of a string expression."""
    block_key = (
        secret_key
        if len(secret_key) <= _HMAC_BLOCK_BYTES
        else hashlib.sha256(secret_key).digest()
    )
    padded_key = block_key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    inner_digest = f"unhex(sha2(concat(X'{inner_key}', binary({message})), 256))"
    return f"sha2(concat(X'{outer_key}', {inner_digest}), 256)"


def _generate_candidates(
    attempts: DataFrame, secret_key: bytes, given_names: GivenNames
) -> DataFrame:
    pool_cases = " ".join(
        rf"WHEN gender = '{gender}' AND value RLIKE r'^\p{{Is{script}}}' THEN {sql_array(names)}"
        for (script, gender), names in given_names.items()
        if names
    )
    pad_char = r"if(value RLIKE r'\p{L}$', right(value, 1), '0')"
    seeded = attempts.select(
        *("kind", "value", "attempt"),
        *named_columns(
            seed=hmac_sha256(secret_key, "concat_ws(':', kind, attempt, value)"),
            stretch=f"int(attempt div {_ATTEMPTS_PER_LENGTH})",
            pool=f"CASE WHEN false THEN array('') {pool_cases} END",
        ),
    )
    # explode() blocks predicate pushdown: otherwise each later filter would recompute the candidate.
    return (
        seeded.withColumn(
            "model", F.expr(f"concat(value, repeat({pad_char}, stretch))")
        )
        .withColumn("drawn", F.expr(_scramble_text("model")))
        .select(
            "kind",
            "value",
            "attempt",
            *named_columns(surrogate=f"explode(array({_valid_surrogate_expr()}))"),
        )
    )


def _seeded_random_int(position: str, upper_bound: str) -> str:
    """Return SQL for an integer below ``upper_bound``, derived from the row's seed and position."""
    return f"int(bigint(conv(left(sha2(concat(seed, {position}), 256), 12), 16, 10)) % {upper_bound})"


def _scramble_text(text: str) -> str:
    """Return SQL that randomises letters and digits, preserving script, class, case and hex format."""
    is_hex = f"kind IN ('secret', 'ipv6') AND c RLIKE '[a-f]' AND NOT {text} RLIKE '[g-zG-Z]'"
    class_cases = " ".join(
        f"WHEN c RLIKE r'{pattern}' THEN '{letters}'" for pattern, letters in _ALPHABETS
    )
    alphabet = f"CASE WHEN {is_hex} THEN 'abcdef' {class_cases} ELSE c END"
    alphabets = f"transform(split(lower({text}), ''), c -> {alphabet})"
    scrambled = f"transform({alphabets}, (a, i) -> substr(a, 1 + {_seeded_random_int('i', 'length(a)')}, 1))"
    return match_case(text, f"array_join({scrambled}, '')")


def _valid_surrogate_expr() -> str:
    """Return SQL that turns the scrambled value into a valid value of its kind."""
    card_payload = "concat(left(value, 1), substr(drawn, 2, length(drawn) - 2))"
    card_checksum = luhn_sum(f"concat({card_payload}, '0')")
    iban_remainder = modulo_97("concat(substr(drawn, 5), left(value, 2), '00')")
    octet = f"""CASE
        WHEN stretch > 0 THEN 1 + {_seeded_random_int("i", "if(i = 0, 223, 254)")}
        WHEN length(part) = 1 THEN 1 + {_seeded_random_int("i", "9")}
        WHEN length(part) = 2 THEN 10 + {_seeded_random_int("i", "90")}
        ELSE 100 + {_seeded_random_int("i", "if(i = 0, 124, 155)")} END"""
    sampled_names = f"transform(sequence(0, stretch), i -> pool[{_seeded_random_int('i', 'size(pool)')}])"
    return f"""CASE
        WHEN kind = 'card' THEN concat({card_payload}, pmod(-{card_checksum}, 10))
        WHEN kind = 'iban'
            THEN concat(left(value, 2), lpad(string(98 - {iban_remainder}), 2, '0'), substr(drawn, 5))
        WHEN kind IN ('phone', 'ssn')
            THEN concat(if(value LIKE '0%', 0, 2 + {_seeded_random_int("0", "7")}), substr(drawn, 2))
        WHEN kind = 'ipv4'
            THEN array_join(transform(split(value, '[.]'), (part, i) -> string({octet})), '.')
        WHEN pool IS NOT NULL THEN lower(array_join({sampled_names}, '-'))
        ELSE drawn END"""
