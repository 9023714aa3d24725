"""Streaming jobs for application scoring and score drift monitoring."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.operators.reshape import union_by_name
from riskloom.operators.stability import BaselineDistribution
from riskloom.plans.applicants.features import CSV_NULL_VALUE, validate
from riskloom.plans.credit_models.scoring import Scorer
from riskloom.plans.scores.monitoring import filter_live_scores
from riskloom.session import run_concurrently, setting
from riskloom.sources.extracts import CORRUPT_RECORD_COLUMN, with_corrupt_record_field
from riskloom.sources.schemas import (
    APPLICANTS,
    DATE,
    DOUBLE,
    FLAG,
    ID,
    INT,
    TEXT,
    table,
)
from riskloom.streaming.feeds import read_file_stream
from riskloom.streaming.job import SPAN, StreamJob

SCORED_SCHEMA = table(applicant_id=ID, pd=DOUBLE, score=INT, decision=TEXT)
QUARANTINE_SCHEMA = StructType(
    [*with_corrupt_record_field(APPLICANTS), *table(errors=TEXT)]
)
DRIFT_SCHEMA = table(model=TEXT, scored_on=DATE, n=ID, psi=DOUBLE, alert=FLAG)

STATE_PARTITIONS = 4


def read_application_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read applications as a stream, with the same schema and null handling as the batch job."""
    return read_file_stream(
        spark, path, APPLICANTS, nullValue=CSV_NULL_VALUE, **options
    )


class ApplicantScoringJob(StreamJob):
    """Appends valid applications to ``scored`` and invalid ones, with errors, to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer) -> None:
        super().__init__(spark, folder)
        self.scorer = scorer
        self.scored, self.refused = self.log("scored", SCORED_SCHEMA), self.log(
            "quarantine", QUARANTINE_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if CORRUPT_RECORD_COLUMN not in stream.columns:
            stream = stream.withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast(TEXT))
        return validate(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("valid")
        run_concurrently(
            self.spark,
            [
                partial(
                    self.scored.replace,
                    self.scorer.score(batch_df.filter(is_valid)),
                    batch_id,
                ),
                partial(self.refused.replace, batch_df.filter(~is_valid), batch_id),
            ],
        )

    def result(self) -> DataFrame:
        applications = union_by_name(
            self.scored.read().withColumn("valid", lit(True)),
            self.refused.read().withColumn("valid", lit(False)),
        )
        return applications.select("applicant_id", "valid", "pd", "score", "decision")


class ScoreDriftJob(StreamJob):
    """Maintains the ``drift`` table with each model's daily PSI against a fixed baseline.

    The state is only ten counters per model and day, so no watermark is needed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: BaselineDistribution,
        development_end: date,
        alert_threshold: float = 0.25,
    ) -> None:
        super().__init__(spark, folder, days_per_partition=364)
        self.baseline = baseline
        self.development_end = development_end
        self.alert_above = alert_threshold
        self.drift = self.table("drift", DRIFT_SCHEMA, ["model", "scored_on"])

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start with few state partitions, since each micro-batch commits a file per partition."""
        with setting(self.spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS):
            return super().start(*streams, interval=interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        daily_psi = self.baseline.compare(
            filter_live_scores(stream, self.development_end), ["scored_on"], "pd"
        )
        return daily_psi.drop("bins").withColumns(
            {"alert": col("psi") > self.alert_above, SPAN: self.spans.of("scored_on")}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.drift.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.drift.read().select(DRIFT_SCHEMA.names)
