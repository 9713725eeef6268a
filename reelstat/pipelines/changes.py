"""Changes to stored datasets that a stop can't leave half done.

A change is first staged: everything that it will write is written to a folder
of its own, while the datasets stay as they are. A log record then says that it
is complete, and only after that it is published, by overwriting the datasets
from the staged copy. Publishing can be repeated, so a run that finds a change
staged but not published just publishes it again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Hook = Callable[[str], None]


class ChangeLog:
    """Which changes to some datasets were staged and published, kept under ``root``.

    ``publish`` overwrites the datasets from ``staged``, the folder that every
    change in turn is staged in. One process at a time may change the datasets.
    """

    SCHEMA = "number BIGINT, change_id STRING, state STRING"

    def __init__(self, spark: SparkSession, root: str, publish: Callable[[], None]):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/log"
        self.staged = f"{root.rstrip('/')}/staged"
        self.publish = publish

    def _last(self, change_id: str | None = None) -> tuple[int, str | None, str | None]:
        """Number, id and state of the last record, or of the last with this id."""
        try:
            logged = self.spark.read.schema(self.SCHEMA).parquet(self.path)
            if change_id is not None:
                logged = logged.where(F.col("change_id") == change_id)
            # A change is published after it is staged.
            order = F.struct("number", (F.col("state") == "published").alias("done"), "change_id", "state")
            last = logged.agg(F.max(order)).first()[0]
        except AnalysisException:  # nothing changed yet
            last = None
        return (last.number, last.change_id, last.state) if last else (0, None, None)

    def _record(self, number: int, change_id: str, state: str) -> None:
        self.spark.createDataFrame([(number, change_id, state)], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def resume(self, hook: Hook | None = None) -> str | None:
        """Publish a change that stopped after it was staged; return its id, if there is one."""
        number, change_id, state = self._last()
        if state != "staged":
            return None
        log.info("publishing %s", change_id)
        self.publish()
        if hook is not None:
            hook("published")
        self._record(number, change_id, "published")
        return change_id

    def published(self, change_id: str) -> bool:
        """Whether the change was made before."""
        return self._last(change_id)[2] == "published"

    def run(self, change_id: str, stage: Callable[[], None], hook: Hook | None = None) -> None:
        """Stage and publish a change, after finishing the one before.

        ``hook`` is called after each step, with its name.
        """
        self.resume(hook)
        stage()
        if hook is not None:
            hook("written")
        self._record(self._last()[0] + 1, change_id, "staged")
        if hook is not None:
            hook("staged")
        self.resume(hook)
