"""Read executed plans and task metrics from the Spark event log, including actions that a job runs before it returns."""

import json
from collections import defaultdict
from pathlib import Path

from pyspark.sql import SparkSession


class ExecutionRecorder:
    """Report the query plans and tasks executed since the recorder was created."""

    def __init__(self, spark: SparkSession):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        # A later builder can overwrite the session config, but the SparkContext keeps logging to its original directory.
        (self._log,) = Path(
            spark.sparkContext.getConf().get("spark.eventLog.dir")
        ).glob("local-*")
        self._bus.waitUntilEmpty()
        self._start = self._log.stat().st_size

    @staticmethod
    def settings(log_dir: Path) -> dict[str, str]:
        return {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        }

    def _events(self, event_type: str) -> list[dict]:
        self._bus.waitUntilEmpty()
        with self._log.open("rb") as log_file:
            log_file.seek(self._start)
            return [
                json.loads(line)
                for line in log_file
                if event_type.encode() in line[:100] and line.endswith(b"\n")
            ]

    def plan_steps(self) -> list[str]:
        """Return one line per operator across all physical plans."""
        plans = [
            event["physicalPlanDescription"]
            for event in self._events("SQLExecutionStart")
        ]
        return [
            line.lstrip(" :+-*()0123456789")
            for plan in plans
            for line in plan.splitlines()
        ]

    def _tasks(self) -> list[dict]:
        return [
            task
            for task in self._events("SparkListenerTaskEnd")
            if "Task Metrics" in task
        ]

    def _shuffle_reads(self) -> list[list[int]]:
        """Return the number of shuffle records read by each task, grouped by stage."""
        reads_by_stage = defaultdict(list)
        for task in self._tasks():
            reads_by_stage[task["Stage ID"]].append(
                task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(reads_by_stage.values())

    def shuffled_rows(self) -> int:
        """Return the total number of shuffle records written by all tasks."""
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self._tasks()
        )

    def shuffled_bytes(self) -> int:
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self._tasks()
        )

    def checkpoints(self) -> int:
        """Return the number of intermediate results written to the checkpoint directory."""
        return sum(
            event["description"].startswith("checkpoint at")
            for event in self._events("SQLExecutionStart")
        )

    def largest_shuffle_read(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        return max(map(max, self._shuffle_reads()))

    def lopsided_stages(self, share: float, min_rows: int) -> list[list[int]]:
        """Return the per-task shuffle reads of skewed stages: one task read over ``min_rows`` and over ``share`` of the rows."""
        return [
            reads
            for reads in self._shuffle_reads()
            if max(reads) > max(min_rows, share * sum(reads))
        ]
