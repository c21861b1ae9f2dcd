"""Strict JSON Lines parsing: malformed lines are rejected, and an invalid field does not affect the other fields."""

from collections.abc import Sequence

from hexleaf.functions.expressions import literal
from hexleaf.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_objects(text: str, keys: Sequence[str]) -> str:
    """Parse text into an array with one struct of variants if it is exactly one JSON object, otherwise empty or null.

    Spark stops parsing after the first value, so it would accept two concatenated lines. To detect this, the text
    is wrapped in an array and followed by a sentinel object that is only reached if there is no trailing content.
    """
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    wrapped_json = f"""concat('[', {text}, ',{{"_seal":"', xxhash64({text}), '"}}]')"""
    parsed = f"from_json({wrapped_json}, 'array<struct<{fields}, _seal: string>>', {_STRICT_JSON_OPTIONS})"
    is_single_object = f"size(p) = 2 AND get(p, 0) IS NOT NULL AND get(p, 1)._seal = string(xxhash64({text}))"
    return f"transform(filter(array({parsed}), p -> {is_single_object}), p -> p[0])"


def json_member(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, {literal('$.' + path)})"


def json_string(variant: str) -> str:
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def json_number(variant: str) -> str:
    """Cast a variant to a double. `to_json` keeps strings quoted, so anything but a JSON number becomes null."""
    return finite_or_null(f"try_cast(to_json({variant}) AS double)")


def json_integer(variant: str) -> str:
    decimal_expr = f"try_cast(to_json({variant}) AS decimal(38, 18))"
    return f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS bigint), NULL)"
