"""The streaming job over web server logs."""

from freshet.operators.windows import WINDOW
from freshet.plans.web_logs import views
from freshet.sources.inputs import table
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job


class WebLogMonitoringJob(Job):
    """Maintain per-minute metrics by user, action, referrer, status code and security level.

    Raw requests are not stored. Medians are computed from a response time histogram and distinct
    IP counts from a deduplicated address table, so updating a window reads only a few rows, even
    for a high-volume user such as a crawler.
    """

    inputs = {"logs": table("web_logs", *views.LOG_COLUMNS)}
    caches_input = True
    append_tables = ("latency_counts", "addresses")
    keyed_tables = {
        "user_metrics": views.USER_MINUTE_KEY,
        "referrer_activity": ("referrer", *WINDOW),
        "action_counts": ("user_action", *WINDOW),
        "top_actions": WINDOW,
        "status_totals": ("status_code", *WINDOW),
        "status_distribution": WINDOW,
        "security_totals": ("security_level", *WINDOW),
        "security_summary": WINDOW,
    }
    sorted_by = {
        **dict.fromkeys(append_tables, ("window_start", "username")),
        **dict.fromkeys(("action_counts", "status_totals", "security_totals"), WINDOW),
    }

    def update(self, batch: Batch) -> None:
        logs = batch["logs"]
        batch.append("latency_counts", views.latency_counts(logs))
        batch.append_new("addresses", views.addresses(logs))
        batch.accumulate("action_counts", views.action_counts(logs))
        batch.accumulate("status_totals", views.status_totals(logs))
        batch.accumulate("security_totals", views.security_totals(logs))
        batch.accumulate("referrer_activity", views.referrer_activity(logs))

        batch.refresh("user_metrics", views.user_metrics, "latency_counts", "addresses")
        batch.refresh("top_actions", views.top_actions, "action_counts")
        batch.refresh("status_distribution", views.status_distribution, "status_totals")
        batch.refresh("security_summary", views.security_summary, "security_totals")
