"""Fallback parser that extracts selected members from JSON objects that Spark's parser rejects.

Spark's parser limits nesting depth and number length, and rejects duplicate keys, even in members
that are not selected. These expressions validate the syntax without those limits.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# JSON token patterns. An invalid token consumes the rest of the input and matches no rule below.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = f"{_NUMBER}|true|false|null"
_PUNCTUATION = r"[\[\]{}:,]"
_TOKEN = rf"{_STRING}|{_SCALAR}|{_PUNCTUATION}|[^ \t\r\n](?s:.*)"

# The parser stack is a string, top first: "s" is a string, "v" any other value, and "(" and "<" are
# an open array and an open object after a comma. Each rule reduces a just-completed construct.
_REDUCTION_RULES = {
    r"^,[sv][\[(]": "(",
    r"^,[sv]:s[{<]": "<",
    r"^(?:\](?:\[|[sv][\[(])|\}(?:\{|[sv]:s[{<]))": "v",
}


def select_json_members(
    text: Column, names: Collection[str], decimal_types: dict[str, DecimalType]
) -> Column:
    """Return the object with only the named members, or null if ``text`` is not one JSON object.

    Nested values become ``[]``. Numeric members in ``decimal_types`` are rounded from their full
    precision.
    """

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["opened"]
        current_name = state["name"]
        symbol = (
            F.when(_matches_pattern(token, _STRING), "s")
            .when(_matches_pattern(token, _SCALAR), "v")
            .when(_matches_pattern(token, _PUNCTUATION), token)
        )
        next_stack = F.concat(symbol, stack)
        for pattern, replacement in _REDUCTION_RULES.items():
            next_stack = F.regexp_replace(next_stack, pattern, replacement)

        value = F.when(token.isin("{", "["), "[]")
        for member, dtype in decimal_types.items():
            value = value.when(
                (current_name == member) & _matches_pattern(token, _NUMBER),
                _round_json_number(token, dtype),
            )
        is_selected = stack.isin(":s{", ":s<") & current_name.isin(*names)
        member = F.when(
            is_selected,
            F.format_string('"%s":%s', current_name, value.otherwise(token)),
        )
        unquoted = F.get_json_object(F.concat(F.lit("["), token, F.lit("]")), "$[0]")
        return _parser_state(
            next_stack,
            F.when(stack.isin("{", "<"), unquoted).otherwise(current_name),
            F.array_compact(F.array_append(state["kept"], member)),
        )

    def build_object(state: Column) -> Column:
        members = F.array_join(state["kept"], ",")
        return F.when(state["opened"] == "v", F.format_string("{%s}", members))

    initial_state = _parser_state(F.lit(""), F.lit(""), F.array().cast("array<string>"))
    selected_json = F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0),
        initial_state,
        consume_token,
        build_object,
    )
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return F.when(trimmed.startswith("{") & trimmed.endswith("}"), selected_json)


def _parser_state(stack: Column, name: Column, members: Column) -> Column:
    return F.struct(stack.alias("opened"), name.alias("name"), members.alias("kept"))


def _matches_pattern(token: Column, pattern: str) -> Column:
    return token.rlike(rf"\A(?:{pattern})\z")


def _round_json_number(number: Column, dtype: DecimalType) -> Column:
    """Round to ``dtype``, or return ``[]`` on overflow. Extreme exponents skip the decimal cast."""
    magnitude = F.abs(number.cast("double"))
    rounded = F.when(
        magnitude < 10.0**dtype.precision, number.try_cast(dtype).cast("string")
    )
    return F.when(magnitude < 10.0 ** -(dtype.scale + 1), "0").otherwise(
        F.coalesce(rounded, F.lit("[]"))
    )
