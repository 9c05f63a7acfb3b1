"""Streaming job over user risk messages."""

from pyspark.sql import functions as F

from freshet.operators.joins import without
from freshet.operators.ranking import filter_max_rows
from freshet.plans.risk import views
from freshet.streaming.batch import Batch
from freshet.streaming.job import TopicJob


class HighestRiskJob(TopicJob):
    """Incrementally maintain all records with the maximum risk score.

    While the maximum is unchanged, new records are only appended. When it increases, the old
    records are deleted by their shared key, so a large result set is never rescanned.
    """

    topics = ("user_risk",)
    append_tables = ("quarantine",)
    keyed_tables = {"top_score": ("risk",), "highest_risks": ("risk",)}

    def update(self, batch: Batch) -> None:
        batch.append("quarantine", batch["rejected"])
        records = views.risk_records(batch["user_risk"])
        scores = records.select("risk")
        if not batch.is_first:
            scores = scores.unionByName(batch.previous("top_score"))
        batch.overwrite("top_score", scores.agg(F.max("risk").alias("risk")))

        top_score = batch.read("top_score")
        stale_scope = batch.scope(
            ["risk"], without(batch.previous("top_score"), top_score)
        )
        batch.replace(
            "highest_risks",
            stale_scope,
            filter_max_rows(records, "risk", among=top_score),
        )
