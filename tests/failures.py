"""Made-up failures of tasks."""

from pyspark import TaskContext
from pyspark.sql import DataFrame


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """The same rows, but every task's first attempt dies after it has delivered them."""

    def deliver_then_die(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return rows.mapInArrow(deliver_then_die, rows.schema)
