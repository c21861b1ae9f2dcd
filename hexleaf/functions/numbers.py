"""SQL expressions for ratios and rounding that return null instead of NaN or an error."""


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and infinities with null."""
    return f"if(abs({value}) < double('inf'), double({value}), NULL)"


def percent(numerator: str, denominator: str) -> str:
    return f"try_divide(100D * ({numerator}), {denominator})"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Compute a percentage of two counts, rounded half up to two decimals. Integer arithmetic keeps ties exact."""
    rounding_offset = f"if({numerator} < 0, -1L, 1L) * abs(bigint({denominator}))"
    return f"if({denominator} = 0, NULL, ((20000L * {numerator} + {rounding_offset}) div (2L * {denominator})) / 100D)"


def settled(value: str) -> str:
    """Round off floating-point error caused by summation order, before ranking or comparing with a threshold."""
    return f"round({value}, 9)"


def weighted_mean(value: str, weight: str) -> str:
    return f"try_divide(sum(({value}) * {weight}), sum({weight}))"


def quantile(value: str, fraction: float) -> str:
    """Return an aggregate for the exact, linearly interpolated quantile of a group that is known to be small.

    Equivalent to Spark's `percentile`, whose per-group hash table is several times more expensive with many groups.
    For groups of unbounded size, use `ordering.aggregate_with_quantiles`.
    """
    return sorted_quantile(f"sort_array(collect_list({value}))", fraction)


def sorted_quantile(values: str, fraction: float) -> str:
    """Compute the linearly interpolated quantile of an ascending array without nulls, or null if it is empty."""
    position = f"({fraction}D * (size({values}) - 1))"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} % 1))"


def median(value: str) -> str:
    return quantile(value, 0.5)
