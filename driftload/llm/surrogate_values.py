"""Generate format-preserving surrogate values for entities from a secret key."""

import hashlib
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    floor,
    initcap,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from driftload.functions.expressions import let
from driftload.llm.personal_data import GivenNames, luhn_sum

# Consonants and vowels used to generate words in each script.
_LETTERS = {
    "Latin": ("bdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφχ", "αειου"),
}
# Alphabets for scripts without letter case.
_CASELESS_LETTERS = {
    "Arabic": "ابتجحدرسعفقكلمنهوي",
    "Devanagari": "कगचजतदनपबमयरलवसह",
    "Han": "王李张刘陈杨黄赵吴周徐孙马朱胡郭",
    "Hangul": "김이박최정강조윤장임한오서신권황",
    "Hebrew": "אבגדהוזחטילמנסקרשת",
    "Hiragana": "あいうえおかきくけこさしすせそ",
    "Katakana": "アイウエオカキクケコサシスセソ",
}
# Suffixes for synthetic names by role, and a pattern that detects feminine surnames.
_NAME_SUFFIXES = {
    "Latin": {"female": "na", "male": "ro", "family": "ner", "her family": "ner"},
    "Cyrillic": {"female": "на", "male": "слав", "family": "нов", "her family": "нова"},
    "Greek": {
        "female": "νη",
        "male": "νος",
        "family": "πουλος",
        "her family": "πουλου",
    },
}
_FEMININE_SURNAME_PATTERN = "(?:ова|ева|ёва|ина|ая|ου|ού|η|ή|α|ά)$"

# After this many attempts, a name list or narrow format is considered exhausted.
_FORMAT_PRESERVING_ATTEMPTS = 12


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C)
    )
    inner_hash = sha2(concat(inner_key, message.cast("binary")), 256)
    return sha2(concat(outer_key, unhex(inner_hash)), 256)


def generate_candidate(given_names: GivenNames) -> Column:
    """Generate a surrogate from a row's ``kind``, ``value``, ``role``, ``seed`` and ``attempt``."""
    kind, value = col("kind"), col("value")
    tld = regexp_extract(value, r"\.[^.]+$", 0)
    email_without_tld = left(value, length(value) - length(tld))
    return (
        when(kind == "email", concat(_scramble_text(email_without_tld), tld))
        .when(
            kind == "ipv4",
            array_join(transform(split(value, r"\."), _generate_octet), "."),
        )
        .when(
            kind == "ipv6",
            _substitute_characters(value, {r"\p{XDigit}": "0123456789abcdef"}),
        )
        .when(kind == "card", _generate_card_number(value))
        .when(kind == "name", _name(value, given_names))
        .otherwise(
            overlay(_scramble_text(value), _seeded_choice("2345678", lit(-1)), 1)
        )
    )


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the original mention's separators, country code and casing to a surrogate."""

    def replace_digit(character: Column, place: Column) -> Column:
        remaining_digits = regexp_count(substr(mention, place + 1), lit(r"\d"))
        should_replace = character.rlike(r"\d") & (
            remaining_digits <= length(surrogate)
        )
        return when(
            should_replace, substr(surrogate, -remaining_digits, lit(1))
        ).otherwise(character)

    def match_case(character: Column, place: Column) -> Column:
        is_upper = substr(mention, place + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_upper, upper(character)).otherwise(character)

    return (
        when(kind.isin("card", "ssn", "phone"), _map_characters(mention, replace_digit))
        .when(kind != "name", _map_characters(surrogate, match_case))
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(initcap(surrogate))
    )


def _name(value: Column, given_names: GivenNames) -> Column:
    """Pick a name of the same script and gender, or synthesize one that lengthens with retries."""
    role, attempt = col("role"), col("attempt")
    role = when(
        (role == "family") & value.rlike(_FEMININE_SURNAME_PATTERN), "her family"
    ).otherwise(role)
    listed_names = [
        when(
            (attempt < _FORMAT_PRESERVING_ATTEMPTS)
            & _starts_with_script(script, value)
            & (role == gender),
            _seeded_choice([name.lower() for name in names], lit(0)),
        )
        for (script, gender), names in given_names.items()
    ]
    syllables = sequence(
        lit(1), 2 + floor(attempt / _FORMAT_PRESERVING_ATTEMPTS).cast("int")
    )

    def synthesize_name(script: str) -> Column:
        consonants, vowels = _LETTERS[script]
        stem = transform(
            syllables,
            lambda n: concat(_seeded_choice(consonants, n), _seeded_choice(vowels, -n)),
        )
        suffixes = (
            when(role == suffix_role, suffix)
            for suffix_role, suffix in _NAME_SUFFIXES[script].items()
        )
        return concat(array_join(stem, ""), coalesce(*suffixes))

    non_latin_names = (
        when(_starts_with_script(script, value), synthesize_name(script))
        for script in ("Cyrillic", "Greek")
    )
    return coalesce(*listed_names, *non_latin_names, synthesize_name("Latin"))


def _generate_card_number(value: Column) -> Column:
    """Generate a card number with the same network and length, and a valid Luhn check digit."""
    payload = left(
        overlay(_scramble_text(value), left(value, lit(1)), 1), length(value) - 1
    )

    def append_check_digit(digits: Column) -> Column:
        check_digit = pmod(-luhn_sum(concat(digits, lit("0"))), lit(10))
        return concat(digits, check_digit.cast("string"))

    return let(payload, append_check_digit)


def _generate_octet(octet: Column, place: Column) -> Column:
    width = when(col("attempt") < _FORMAT_PRESERVING_ATTEMPTS, length(octet))
    low = when(width == 3, 100).when(width == 2, 10).otherwise(1)
    high = when(width == 1, 10).when(width == 2, 100).otherwise(255)
    return (low + _seeded_int(high - low, place)).cast("string")


def _scramble_text(text: Column) -> Column:
    """Replace each digit and letter with one from the same character class and script."""
    alphabets = {r"\p{N}": string.digits}
    for script, (consonants, vowels) in _LETTERS.items():
        alphabets |= {f"[{vowels}]": vowels, rf"\p{{Is{script}}}": consonants}
    alphabets |= {
        rf"\p{{Is{script}}}": letters for script, letters in _CASELESS_LETTERS.items()
    }
    return _substitute_characters(text, alphabets | {r"\p{L}": string.ascii_lowercase})


def _substitute_characters(text: Column, alphabets: dict[str, str]) -> Column:
    def substitute(character: Column, place: Column) -> Column:
        options = (
            when(character.rlike(pattern), _seeded_choice(letters, place))
            for pattern, letters in alphabets.items()
        )
        return coalesce(*options, character)

    return _map_characters(text, substitute)


def _map_characters(text: Column, func) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _starts_with_script(script: str, text: Column) -> Column:
    return text.rlike(rf"^\p{{Is{script}}}")


def _seeded_choice(options: Sequence[str], place: Column) -> Column:
    return split(lit("\n".join(options)), "\n")[_seeded_int(lit(len(options)), place)]


def _seeded_int(bound: Column, place: Column) -> Column:
    """Hash the row's seed and the position ``place`` to an integer in ``[0, bound)``."""
    return pmod(xxhash64("seed", place), bound).cast("int")
