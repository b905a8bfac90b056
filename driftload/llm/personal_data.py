"""Detect personal data (PII) in text using Spark's built-in regular expression functions.

An entity is a ``kind`` and a normalized ``value`` that does not depend on formatting.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    flatten,
    format_string,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
)

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not ordinary words, by script and gender.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Chloe
        Claire Claudia Elena Elizabeth Emily Emma Fatima Francesca Giulia Hannah Helen Ingrid Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika
        Nancy Olivia Patricia Priya Rachel Rebecca Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alexander Andrew Anthony Antonio Brian Carlos Charles Christopher
        Daniel David Diego Edward François George Giovanni Hans Henry Jacques James Javier John José
        Joseph Juan Jürgen Kevin Klaus Luis Lukas Marco Matthew Michael Miguel Mohammed Omar Pablo
        Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья
        Ольга Светлана Татьяна Юлия""".split(),
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил
        Николай Павел Сергей Юрий""".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία".split(),
    "male": "Herr Monsieur Mr Señor Sir Sr Господин Κύριος".split(),
    "unknown": "Dr Prof".split(),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
# Patterns for the kinds of PII identified by format, in order of precedence.
_PII_PATTERNS = {
    "email": rf"[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}._%+-]{{0,63}}+@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,8}}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}"
    ),
}
_COUNTRY_CODE = r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d|1(?=\D))"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# Uncased letters are excluded because scripts without spaces put numbers directly next to letters.
_WORD_CHAR = r"[\p{Lu}\p{Ll}\p{N}]"
_ANY_PII_PATTERN = (
    rf"(?<!{_WORD_CHAR})(?:{'|'.join(_PII_PATTERNS.values())})(?!{_WORD_CHAR}|\.\d)"
)
_NAME = r"(?:O'|Ma?c(?=\p{Lu}))?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_TITLE = rf"(?:{'|'.join(chain(*TITLES.values()))})\.? "


def has_personal_data(text: Column, given_names: GivenNames) -> Column:
    """Return whether the text contains a match for ``mention_pattern``, or false if it is null."""
    has_structured_pii = text.rlike("[0-9@:]") & text.rlike(_ANY_PII_PATTERN)
    return coalesce(
        has_structured_pii | text.rlike(_person_pattern(given_names)), lit(False)
    )


def people(text: Column, given_names: GivenNames) -> Column:
    """Extract distinct person names: a title or a known given name, followed by another name."""
    return array_distinct(
        regexp_extract_all(text, lit(_person_pattern(given_names)), 0)
    )


def name_words(person: Column) -> Column:
    """Strip leading titles from a name and split it into words."""
    return split(regexp_replace(person, f"^(?:{_TITLE})+", ""), " ")


def name_role(
    person: Column, position: Column, word: Column, given_names: GivenNames
) -> Column:
    """Classify a word as a ``female`` or ``male`` given name (by list or title), or ``family``."""
    roles = []
    for (_, gender), names in given_names.items():
        roles.append(when(word.isin(list(names)), gender))
    for gender in ("female", "male"):
        has_title = regexp_extract(person, r"^\p{L}+", 0).isin(TITLES[gender])
        roles.append(
            when(has_title & (position < size(name_words(person)) - 1), gender)
        )
    return coalesce(*roles, lit("family"))


def mention_pattern(person_names: Column) -> Column:
    """Build a per-text regex for structured PII and each name word, as written or in upper case.

    A standalone family name therefore also matches if the text names that person elsewhere.
    """
    words = array_distinct(flatten(transform(person_names, name_words)))
    alternation = array_join(sort_array(words, asc=False), "|")
    name_pattern = format_string(
        rf"|(?=\p{{Lu}}){_START}(?:%s|%s){_END}", alternation, upper(alternation)
    )
    return concat(
        lit(_ANY_PII_PATTERN), when(size(person_names) > 0, name_pattern).otherwise("")
    )


def classify_mention(mention: Column) -> Column:
    """Return the kind of a mention, or null for a card-like number that fails the Luhn check.

    The usual 16-digit length always counts as a card, since a mistyped card is nearly as sensitive.
    """
    cases = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PII_PATTERNS.items()
    )
    kind = coalesce(*cases, lit("name"))
    digits = _extract_digits(mention)
    is_card = (length(digits) == 16) | (luhn_sum(digits) % 10 == 0)
    return when((kind != "card") | is_card, kind)


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Reduce cards, SSNs and phone numbers (minus country code) to digits; lowercase the rest."""
    return (
        when(
            kind == "phone", _extract_digits(regexp_replace(mention, _COUNTRY_CODE, ""))
        )
        .when(kind.isin("card", "ssn"), _extract_digits(mention))
        .otherwise(lower(upper(mention)))
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(digits), lit(r"\d"), 0)
    return aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
    )


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _person_pattern(given_names: GivenNames) -> str:
    given_name = (
        "(?:" + "|".join(rf"\Q{name}\E" for name in chain(*given_names.values())) + ") "
    )
    # Only try the name list where there are two consecutive capitalised words.
    lookahead = rf"(?=\p{{Lu}}){_START}(?=\p{{L}}++\.? \p{{Lu}})"
    titled_name = (
        rf"(?:{_TITLE}){{1,3}}(?:{given_name}(?={given_name}))?{_NAME}(?: {_NAME})?"
    )
    return rf"{lookahead}(?:{titled_name}|(?:{given_name}){{1,2}}{_NAME}){_END}"
