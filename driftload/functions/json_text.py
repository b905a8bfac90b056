"""Split JSON text into records without parsing it, for input too large to parse as one value.

A text is a single strict JSON value if and only if its ``json_skeleton`` and every value returned
by ``extract_outer_values`` are too.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    exists,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    when,
)

from driftload.functions.expressions import let

# Text up to this size stays within the Spark parser's size limits for values and strings.
PARSED_WHOLE = 16 * 2**20
# The parser's limits on digits per number, key length and nesting depth.
_MOST_DIGITS = 1_000
_MOST_KEY_CHARACTERS = 50_000
_MOST_LEVELS = 1_000

# A regex nested deeper than this could overflow a task's stack.
_MAX_DEPTH = 400
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_OPENING = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|'
_CLOSING = r")*+[\]}]"
_NUMBER_CHAR = r"[\d.eE+-]"
_ONLY_TOKENS = rf'\A(?:[ \t\r\n\[\]{{}},:]++|{_NUMBER_CHAR}++|""|true|false|null)*+\z'


def extract_outer_values(text: Column) -> Column:
    """Extract the raw text of each object and string that is not nested in an object.

    In a valid file, these are the records.
    """
    return regexp_extract_all(text, _outer_value_pattern(text), 0)


def json_skeleton(text: Column) -> Column:
    """Replace each value matched by ``extract_outer_values`` with an empty object."""
    return regexp_replace(text, _outer_value_pattern(text), lit("{}"))


def is_too_deep(skeleton: Column) -> Column:
    """Check whether a skeleton still contains an object that was too deeply nested to extract."""
    return json_skeleton(skeleton) != skeleton


def exceeds_parser_limits(text: Column) -> Column:
    """Check whether text looks like complete JSON but exceeds a number, key or depth limit.

    The parser fails the same way on such text as on malformed JSON, so this distinguishes the two.
    """

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = when(bracket.isin("[", "{"), 1).otherwise(-1)
        return when(depth < _MOST_LEVELS, depth + delta).otherwise(depth)

    def is_long_key(token: Column) -> Column:
        return token.endswith(":") & (length(token) > _MOST_KEY_CHARACTERS)

    def check_limits(masked_text: Column) -> Column:
        open_count, close_count = (
            regexp_count(masked_text, lit(pattern)) for pattern in (r"[\[{]", r"[\]}]")
        )
        brackets = regexp_extract_all(masked_text, lit(r"[\[\]{}]"), 0)
        exceeds_limit = (
            masked_text.rlike(f"(?<!{_NUMBER_CHAR}){_NUMBER_CHAR}{{{_MOST_DIGITS}}}")
            | exists(regexp_extract_all(text, lit(rf"{_STRING}\s*+:?"), 0), is_long_key)
            | (aggregate(brackets, lit(0), update_depth) == _MOST_LEVELS)
        )
        return (
            masked_text.rlike(_ONLY_TOKENS)
            & (open_count == close_count)
            & exceeds_limit
        )

    is_long_enough = octet_length(text) > min(_MOST_DIGITS, _MOST_LEVELS)
    return is_long_enough & let(regexp_replace(text, _STRING, '""'), check_limits)


def _outer_value_pattern(text: Column) -> Column:
    """Build the outer-value regex, unrolling each nesting level because regexes cannot recurse."""
    depth = least(octet_length(text), lit(_MAX_DEPTH))
    opening, closing = (repeat(lit(part), depth) for part in (_OPENING, _CLOSING))
    return concat(lit(rf"(?s){_STRING}|(?=\{{)"), opening, lit("(?!)"), closing)
