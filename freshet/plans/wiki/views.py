"""Views of wiki edits and their contributors."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from freshet.functions.time import MINUTE, timestamp_literal
from freshet.operators.joins import skew_join, drop_nulls
from freshet.operators.ranking import latest_per_key
from freshet.operators.windows import group_by_window

# Separates older from newer accounts. Those registered exactly at the cutoff are in neither group.
REGISTRATION_CUTOFF = datetime(2020, 1, 1, 1, tzinfo=UTC)
EXPERIENCED_MIN_EDITS = 1000


def assemble_edits(
    changes: DataFrame, contributions: DataFrame, users: DataFrame
) -> DataFrame:
    """Join changes to each user's latest contribution and profile, dropping any missing either."""
    latest_contributions = latest_per_key(
        contributions, ["user"], "timestamp", "message_id"
    ).selectExpr("`user` AS contributor", "title", "timestamp AS edit_timestamp")
    profiles = latest_per_key(users, ["name"], "message_id").selectExpr(
        "name AS contributor", "registration", "gender", "editcount AS edit_count"
    )
    contributors = latest_contributions.join(profiles, "contributor")
    edits = changes.selectExpr("message_id", "`user` AS contributor")
    enriched_edits = skew_join(edits, contributors, ["contributor"])
    return enriched_edits.select("message_id", *contributors.columns)


def clean_edits(raw_edits: DataFrame) -> DataFrame:
    """Parse edits, dropping those without a timestamp, registration time or integer edit count."""
    raw_count = col("edit_count")
    edits = raw_edits.select(
        "message_id",
        "contributor",
        "title",
        col("timestamp").alias("edit_timestamp"),
        "registration",
        "gender",
        when(raw_count.rlike(r"^ *[+-]?\d+ *\z"), raw_count.try_cast("int")).alias(
            "edit_count"
        ),
    )
    return drop_nulls(edits, "edit_timestamp", "registration", "edit_count")


def contribution_counts(edits: DataFrame) -> DataFrame:
    """Count edits per minute by the contributor's gender, account age and experience."""
    gender = col("gender")
    registered_at = col("registration")
    edit_count = col("edit_count")
    cutoff = timestamp_literal(REGISTRATION_CUTOFF)
    return group_by_window(edits, [], "edit_timestamp", MINUTE).agg(
        count("*").alias("total_contributions"),
        count_if(gender == "unknown").alias("by_unknown"),
        count_if(gender != "unknown").alias("by_male_or_female"),
        count_if(registered_at < cutoff).alias("registered_before_2020"),
        count_if(registered_at > cutoff).alias("registered_after_2020"),
        count_if(edit_count < EXPERIENCED_MIN_EDITS).alias("under_1000_edits"),
        count_if(edit_count >= EXPERIENCED_MIN_EDITS).alias("from_1000_edits"),
    )
