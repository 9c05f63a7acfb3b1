"""Views of user risk messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count


def risk_records(messages: DataFrame) -> DataFrame:
    """Select each message's ID, user ID, risk score and timestamp."""
    return messages.selectExpr(
        "message_id", "id AS user_id", "risk", "time AS recorded_at"
    )


def spending_by_risk(messages: DataFrame) -> DataFrame:
    """Return the message count, total cost and mean cost per risk score."""
    return messages.groupBy("risk").agg(
        count("*").alias("message_count"),
        F.sum("cost").alias("total_cost"),
        avg("cost").alias("avg_cost"),
    )
