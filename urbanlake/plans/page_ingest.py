"""Load recorded API pages into bronze, one whole channel window at a time.

Every run writes its records, its finished windows and its truncated windows into folders of its
own. The log of finished windows is written last, and readers take only runs whose log is
complete. So a window shows all its records or none, whenever a run stops.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake import schemas
from urbanlake.sources.bronze import bronze_scan, bronze_write
from urbanlake.sources.pages import WINDOW, follow_pages, page_records
from urbanlake.sources.writers import complete_folders


@dataclass(frozen=True)
class PageIngest:
    """The folders below ``base`` that hold what earlier runs loaded."""

    spark: SparkSession
    base: str

    def runs(self) -> list[str]:
        """Names of the runs that ended; one for each call of ``load``."""
        return complete_folders(self.spark, f"{self.base}/finished")

    def finished(self) -> DataFrame:
        """The log of finished windows."""
        paths = [f"{self.base}/finished/{run}" for run in self.runs()]
        return self.spark.read.schema(schemas.FINISHED_WINDOWS).parquet(*paths) if paths else self.spark.createDataFrame([], schemas.FINISHED_WINDOWS)

    def bronze(self) -> DataFrame:
        """Bronze rows of all finished windows."""
        landed = [bronze_scan(self.spark, f"{self.base}/bronze/{run}") for run in self.runs()]
        return reduce(DataFrame.unionByName, landed, self.spark.createDataFrame([], schemas.BRONZE))

    def truncated(self) -> DataFrame:
        """Windows that some run found cut short and none has finished, with the reason: to be fetched again."""
        paths = [f"{self.base}/truncated/{run}" for run in self.runs()]
        if not paths:
            return self.spark.createDataFrame([], "source string, datastream_id long, window_start date, window_end date, stopped_by string")
        return self.spark.read.parquet(*paths).distinct().join(self.finished(), WINDOW, "left_anti")

    def load(self, pages: DataFrame, run: str, ingested_at: str, overwrite: bool = False, max_pages: int | None = None) -> None:
        """Land every window of ``pages`` that can be read to its end.

        Windows in the finished log are left out unless ``overwrite`` is set. ``run`` names this
        run; one that stopped half-way is repeated under the same name.
        """
        if run in self.runs():
            return
        followed = follow_pages(pages, max_pages)
        if not overwrite:
            followed = followed.join(self.finished(), WINDOW, "left_anti")
        followed.where("truncated").select(*WINDOW, "stopped_by").distinct().write.mode("overwrite").parquet(f"{self.base}/truncated/{run}")
        whole = followed.where("not truncated")
        bodies = whole.select(*WINDOW, "page_url").join(pages.select("page_url", "body"), "page_url")
        bronze_write(page_records(bodies, ingested_at), f"{self.base}/bronze/{run}", mode="overwrite")
        markers = whole.groupBy(*WINDOW).agg(F.sum("row_count").alias("row_count")).select(
            "datastream_id", "source", "window_start", "window_end", "row_count", F.lit(False).alias("truncated"), F.lit(ingested_at).cast("timestamp").alias("finished_at")
        )
        markers.write.mode("overwrite").parquet(f"{self.base}/finished/{run}")
