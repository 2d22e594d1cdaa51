"""PII entity definitions: regular expressions and SQL validation checks for each entity type."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender, used to detect full names and as replacement values.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
        Lucía Margaret Maria Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alexander Andreas Andrew Antonio Bob Carlos Charles Christopher
        Daniel David François George Hans Jacques James Javier John José Joseph Juan Klaus Luis
        Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas
        William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Павел Пётр Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics in English, German, French, Spanish and Russian, keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split(),
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Господин".split(),
    None: "Dr Prof Mx".split(),
}

_ALPHANUMERIC = r"\p{Ll}\p{Lu}0-9"
_OPENS = f"(?<![{_ALPHANUMERIC}])"
_CLOSES = f"(?![{_ALPHANUMERIC}])"
_NAME_WORD = r"\p{Lu}(?:[’\x27]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_QUOTE = r"[\x22\x27]"
_SECRET_ASSIGNMENT = (
    rf"(?i:password|passwd|secret|token|api[_-]?key){_QUOTE}? ?"
    rf"(?:= ?{_QUOTE}?|: ?{_QUOTE}|: ?(?=\S{{0,64}}\d))"
)
_KEY_ID = "A[KS]IA"
_TOKEN_PREFIX = "(?:gh[pousr]_|sk_live_|xox[abp]-)"


def luhn_sum(digits: str) -> str:
    """Return SQL for the Luhn sum of a digit string. A valid card number's sum ends in 0."""
    term = "if(i % 2 = 0, int(d), int(d) * 2 % 10 + int(d) div 5)"
    terms = f"transform(split(reverse({digits}), ''), (d, i) -> {term})"
    return f"aggregate({terms}, 0L, (total, term) -> total + term)"


def modulo_97(characters: str) -> str:
    """Return SQL for the IBAN mod-97 checksum. Letters map to 10 through 35."""
    step = "(rest * if(c <= '9', 10, 100) + int(conv(c, 36, 10))) % 97"
    return f"aggregate(split({characters}, ''), 0, (rest, c) -> {step})"


@dataclass(frozen=True)
class EntityType:
    """Detection and normalisation rules for one type of PII entity.

    ``head`` and ``tail`` match a mention's non-identifying prefix and suffix, which are preserved.
    The rest is the entity's ``value``. ``form`` sets how values are compared: ``compact`` ignores
    separators, ``caseless`` ignores case and ``exact`` ignores nothing. ``check`` is a SQL predicate
    that the value must satisfy.
    """

    pattern: str
    form: str
    head: str = ""
    tail: str = ""
    check: str = "true"


# Order matters: if several patterns match at the same position, the first takes precedence.
ENTITY_TYPES = {
    "secret": EntityType(
        rf"{_SECRET_ASSIGNMENT}[^\s\x22\x27]{{6,}}(?<![.,;])"
        rf"|{_KEY_ID}[A-Z0-9]{{16}}|{_TOKEN_PREFIX}[A-Za-z0-9-]{{16,}}+",
        "exact",
        head=f"(?:{_SECRET_ASSIGNMENT})?(?:(?:{_KEY_ID}|{_TOKEN_PREFIX})(?=.))?",
    ),
    "email": EntityType(
        rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@"
        rf"(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}",
        "caseless",
        tail=r"\.[^.]+",
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        "compact",
        check=f"{modulo_97('concat(substr(value, 5), left(value, 4))')} = 1",
    ),
    "card": EntityType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        "compact",
        check=f"{luhn_sum('value')} % 10 = 0",
    ),
    "ssn": EntityType(r"\d{3}-\d\d-\d{4}", "compact"),
    "ipv4": EntityType(rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", "exact"),
    "ipv6": EntityType(
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
        "caseless",
    ),
    "phone": EntityType(
        r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?|\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        "compact",
        head=r"(?:\+(?:[17]|\d{3}(?=\D)|\d\d))?\D*",
    ),
    # Slavic and Icelandic surname suffixes indicate gender, so they are preserved.
    "name": EntityType(
        r"\p{Lu}[\p{L}’\x27-]+",
        "caseless",
        tail="(?<=...)(?iu:[оеё]ва?|ина?|ский|ская|ov[aá]?|sk[ia]|dóttir)",
    ),
}

_STRUCTURED_ENTITY_PATTERN = "|".join(
    kind.pattern for name, kind in ENTITY_TYPES.items() if name != "name"
)
_ALL_TITLES = [title for titles in TITLES.values() for title in titles]


def sql_array(words: Sequence[str]) -> str:
    """Return a SQL array expression for ``words``, which must contain only letters."""
    if not all(re.fullmatch(r"[^\W\d_]+", word) for word in words):
        raise ValueError("names may consist of letters only")
    return f"array_remove(split('{' '.join(words)}', ' '), '')"


def has_entity(text: str, given_names: GivenNames) -> str:
    """Return a SQL predicate that is true if ``text`` contains a candidate entity."""
    return f"{text} RLIKE r'{_OPENS}(?:{_STRUCTURED_ENTITY_PATTERN}|{_person_name_pattern(given_names)}){_CLOSES}'"


def mention_pattern(text: str, given_names: GivenNames) -> str:
    """Return SQL that builds a per-row regex matching every entity mention in ``text``.

    Full names are detected by a title or a known given name. Each part of a detected name then
    matches anywhere in the text, including on its own or in upper case.
    """
    full_names = f"regexp_extract_all({text}, r'{_OPENS}{_person_name_pattern(given_names)}{_CLOSES}', 0)"
    words = f"regexp_extract_all(array_join({full_names}, ' '), r'{_NAME_WORD}', 0)"
    name_parts = f"sort_array(array_except({words}, {sql_array(_ALL_TITLES)}), false)"
    alternatives = f"array_join(transform({name_parts}, part -> concat('|', part, '|', upper(part))), '')"
    return rf"concat(r'{_OPENS}(?:{_STRUCTURED_ENTITY_PATTERN}|(?=\p{{Lu}})(?:(?!)', {alternatives}, r')){_CLOSES}')"


def _person_name_pattern(given_names: GivenNames) -> str:
    given_name = (
        "|".join(name for names in given_names.values() for name in names) or "(?!)"
    )
    next_part = rf"(?:\p{{Lu}}\. |(?:van|von|de|da|di) )?{_NAME_WORD}"
    titled_name = (
        rf"(?:(?:{'|'.join(_ALL_TITLES)})\.? ){{1,3}}{next_part}(?: {next_part})?"
    )
    return rf"(?=\p{{Lu}})(?:{titled_name}|(?:(?:{given_name}) ){{1,2}}{next_part})"
