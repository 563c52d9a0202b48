"""Helpers for configuring the test SparkSession and inspecting its query plans."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_physical_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return each query's physical plan, including queries that materialize intermediate tables."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    job()
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(previous_id + 1, get_last_execution_id() + 1)
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
