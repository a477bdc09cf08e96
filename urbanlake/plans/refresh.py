"""The daily refresh: rebuild silver, gate on the data contract, publish staging and the mart.

Every stage writes its result to a table and continues from the written table, so a lost
executor costs at most the stage it was running and later stages never recompute bronze.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.operators import lakehouse as LH
from urbanlake.operators import quality as Q
from urbanlake.sources.writers import document_write, read_silver, silver_write, table_write


class ContractFailed(RuntimeError):
    """The silver table broke the data contract; nothing downstream was published."""


@dataclass
class RefreshPaths:
    """Output locations of one refresh under a base folder."""

    base: str

    @property
    def silver(self) -> str:
        return f"{self.base}/silver"

    @property
    def report(self) -> str:
        return f"{self.base}/quality_report"

    @property
    def mart(self) -> str:
        return f"{self.base}/fct_station_availability_hourly"

    @property
    def tests(self) -> str:
        return f"{self.base}/model_tests"


def compact_silver(spark: SparkSession, bronze: DataFrame, silver_root: str) -> tuple[DataFrame, int]:
    """Deduplicate and type all bronze rows, replace silver in full, return it and its row count."""
    rows = silver_write(LH.compact(bronze), silver_root)
    return read_silver(spark, silver_root), rows


def quality_check(silver: DataFrame, report_path: str, raise_on_failure: bool = False) -> DataFrame:
    """Evaluate the contract, write the report as a JSON document, optionally fail the job."""
    report = Q.quality_report(silver)
    document_write(report, report_path)
    written = report.sparkSession.read.schema(report.schema).json(report_path)
    if raise_on_failure and not written.first()["passed"]:
        raise ContractFailed(f"data contract failed, see {report_path}")
    return written


def publish_mart(spark: SparkSession, silver: DataFrame, mart_path: str, view: str = "stg_bike_observations") -> tuple[DataFrame, DataFrame]:
    """Publish staging as a temporary view and write the hourly mart as a table."""
    staging = LH.stage_observations(LH.bike_observations(silver))
    staging.createOrReplaceTempView(view)
    table_write(LH.hourly_availability(spark.table(view)), mart_path)
    return spark.table(view), spark.read.parquet(mart_path)


def gated_refresh(spark: SparkSession, bronze: DataFrame, paths: RefreshPaths) -> DataFrame:
    """Silver -> contract gate -> staging view and mart -> model tests.

    Returns one row per check run: the four contract checks, and when they pass the seven
    model tests. A failed contract stops before anything is published.
    """
    silver, _ = compact_silver(spark, bronze, paths.silver)
    report = quality_check(silver, paths.report)
    contract = report.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("contract").alias("stage"), F.lit(c).alias("check"), F.col(c).cast("bigint").alias("failures"))
                    for c in Q.CONTRACT_CHECKS
                ]
            )
        ).alias("r")
    ).select("r.*")
    contract = contract.withColumn("passed", F.col("failures") == 0)
    if not report.first()["passed"]:
        return contract
    staging, mart = publish_mart(spark, silver, paths.mart)
    tests = Q.model_tests(staging, mart)
    table_write(tests, paths.tests)
    model = spark.read.parquet(paths.tests).select(
        F.lit("model").alias("stage"),
        F.concat_ws(".", "model", "column", "test").alias("check"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
    return contract.unionByName(model)
