"""Evaluate and calibrate the rule-based change labels against analyst spot checks."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.expressions import (
    array_literal,
    derive_columns,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import settled
from hexleaf.operators.change import LABELS, LABEL_INPUT_COLUMNS, change_label_sql
from hexleaf.operators.joins import bounded_tasks, force_shuffle_join
from hexleaf.scratch import checkpoint_dataframe

# Candidate values, in hundredths, for the four `Settings` thresholds whose defaults were initial guesses.
THRESHOLD_CANDIDATES = {
    "peak_max": (30, 35, 40, 45, 50),
    "delta_peak_max": (-30, -20, -10),
    "excess_max": (-15, -10, -5),
    "neighbour_max": (-10, -5, 0),
}

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def get_latest_reviewed_labels(checks: DataFrame) -> DataFrame:
    """Return each cell's latest verdict that is a valid label, ignoring surrounding spaces and ASCII case."""
    normalised = derive_columns(
        checks,
        verdict=f"translate(trim(verdict), '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')",
    )
    by_cell = normalised.filter(is_in("verdict", LABELS)).groupBy("cell_idx")
    return by_cell.agg(
        *to_aliased_columns(
            reviewed_label="max_by(verdict, struct(checked_at, check_id))"
        )
    )


def with_reviewed_labels(
    cells: DataFrame, checks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join stored cells to their `reviewed_label` with a bounded task size, and checkpoint the result.

    Forces a shuffle join: verdicts compress so well in Parquet that Spark would otherwise broadcast millions of rows.
    """
    with bounded_tasks(cells), bounded_tasks(checks):
        return checkpoint_dataframe(
            cells.join(
                force_shuffle_join(get_latest_reviewed_labels(checks)), "cell_idx", how
            )
        )


def label_confusion(changes: DataFrame, checks: DataFrame) -> DataFrame:
    """Count cells for every (rule label, reviewed label) pair, with the pair's share of each label's total."""
    reviewed = with_reviewed_labels(
        changes.selectExpr("cell_idx", "label AS rule_label"), checks
    )
    label_cols = ["rule_label", "reviewed_label"]
    explode_labels = f"explode({array_literal(LABELS)})"
    rule_labels = changes.sparkSession.sql(f"SELECT {explode_labels} AS rule_label")
    all_pairs = rule_labels.selectExpr("*", f"{explode_labels} AS reviewed_label")
    matrix = all_pairs.join(
        reviewed.groupBy(*label_cols).agg(*to_aliased_columns(n_cells="count(*)")),
        label_cols,
        "left",
    ).fillna(0)
    return derive_columns(
        matrix,
        share_of_reviewed="try_divide(n_cells, sum(n_cells) OVER (PARTITION BY reviewed_label))",
        share_of_rule="try_divide(n_cells, sum(n_cells) OVER (PARTITION BY rule_label))",
    )


def calibrate_thresholds(
    changes: DataFrame,
    checks: DataFrame,
    candidates: Mapping[str, Sequence[int]] = THRESHOLD_CANDIDATES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid-search the thresholds, scoring each combination by its accuracy against the reviewed labels.

    Cells on the same side of every candidate threshold get the same labels, so only one representative per group
    is evaluated. This makes the cost of the search independent of the number of reviewed cells.
    """
    peak_col = f"peak_{settings.target_year}"
    comparisons = {
        "peak_max": f"{settled(peak_col)} <",
        "delta_peak_max": f"{settled('delta_peak')} <=",
        "excess_max": f"{settled('local_excess')} <=",
        "neighbour_max": f"{settled('neighbour_delta_summer')} <=",
    }
    predicates = [
        f"{comparisons[name]} {value} / 100"
        for name, values in candidates.items()
        for value in values
    ]
    # Labelling with the tuned thresholds at their extremes captures the effect of the fixed thresholds.
    extremes = product(("double('-inf')", "double('inf')"), repeat=2)
    label_exprs = [
        change_label_sql(
            settings,
            **{
                name: regional if name == "neighbour_max" else local
                for name in candidates
            },
        )
        for local, regional in extremes
    ]
    reviewed = with_reviewed_labels(
        changes.select("cell_idx", *LABEL_INPUT_COLUMNS, peak_col), checks
    )
    cell_groups = reviewed.groupBy(
        "reviewed_label",
        *to_aliased_columns(
            sides=f"array({', '.join(predicates)})",
            labels=f"array({', '.join(label_exprs)})",
        ),
    ).agg(
        *to_aliased_columns(
            n_cells="count(*)",
            example=f"first(struct({', '.join([*LABEL_INPUT_COLUMNS, peak_col])}))",
        )
    )

    def explode_threshold_grid(df: DataFrame) -> DataFrame:
        for name, values in candidates.items():
            df = df.selectExpr("*", f"explode({array_literal(values)}) AS {name}")
        return df

    candidate_label = change_label_sql(
        settings, **{name: f"{name} / 100" for name in candidates}
    )
    trials = explode_threshold_grid(
        cell_groups.select("reviewed_label", "n_cells", "example.*")
    ).groupBy(*candidates)
    scores = trials.agg(
        *to_aliased_columns(
            n_checked="sum(n_cells)",
            n_agree=f"sum(if({candidate_label} = reviewed_label, n_cells, 0))",
        )
    )
    combinations = explode_threshold_grid(changes.sparkSession.range(1)).drop("id")
    return derive_columns(
        combinations.join(scores, list(candidates), "left").fillna(0),
        accuracy="try_divide(n_agree, n_checked)",
        fit_rank="rank() OVER (ORDER BY n_agree DESC)",
    )
