"""Count row evaluations to detect when Spark recomputes a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RowCounter:
    """Count the rows evaluated in instrumented DataFrames, accumulated across all actions."""

    def __init__(self, spark: SparkSession):
        self._passed = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        """The number of rows evaluated so far."""
        return self._passed.value

    def watch(self, df: DataFrame) -> DataFrame:
        """Return the same rows, incrementing the counter each time one is evaluated."""
        accumulator = self._passed

        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.where(
            F.udf(count_row, "boolean", useArrow=False).asNondeterministic()()
        )
