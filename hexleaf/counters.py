"""Write metrics collected without triggering an extra Spark job."""

from pyspark.sql import DataFrame, Observation

from hexleaf.functions.expressions import to_aliased_columns


class WriteMetrics:
    """SQL aggregates collected with an `Observation` while a DataFrame is written.

    Call `watch` immediately before the write: Spark avoids double-counting retried tasks only in a job's final stage.
    """

    def __init__(self, **aggregates: str) -> None:
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, *to_aliased_columns(**self._aggregates))

    def read(self) -> dict:
        """Return the metrics by name, once the observed DataFrame has been written."""
        return self._observation.get
