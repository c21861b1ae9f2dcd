"""Helpers for inspecting executed Spark query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

from hexleaf.session import setting


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the final physical plan nodes of each query run in the block. The yielded list is populated on exit."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    first_execution_id = get_last_execution_id() + 1
    with setting(spark, "spark.sql.ui.explainMode", "formatted"):
        yield plans
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        plan_text = (
            store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .partition("===== Subqueries")[0]
        )
        tree, *nodes = plan_text.split("\n\n")
        final_node_ids = tuple(
            re.findall(r"\(\d+\)", tree.partition("== Initial Plan ==")[0])
        )
        plans.append(
            "\n\n".join(
                node
                for node in map(str.strip, nodes)
                if node.startswith(final_node_ids)
            )
        )


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of every shuffle exchange in an executed plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [
        name
        for columns in exchange_inputs
        for name in re.findall(r"(\w+)#\d+", columns)
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and sum its shuffle row counts, which Spark reports to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return sum(
        int(float(count))
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()
        )
    )
