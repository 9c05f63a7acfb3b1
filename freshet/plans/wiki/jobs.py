"""The streaming job over wiki edits."""

from freshet.operators.windows import WINDOW
from freshet.plans.wiki import views
from freshet.streaming.batch import Batch
from freshet.streaming.job import TopicJob


class WikiMonitoringJob(TopicJob):
    """Clean wiki edits, and count them per minute by gender, account age and experience."""

    topics = ("wiki_edits",)
    append_tables = ("edits", "quarantine")
    keyed_tables = {"contribution_counts": WINDOW}

    def update(self, batch: Batch) -> None:
        edits = views.clean_edits(batch["wiki_edits"])
        batch.append("edits", edits)
        batch.accumulate("contribution_counts", views.contribution_counts(edits))
        batch.append("quarantine", batch["rejected"])
