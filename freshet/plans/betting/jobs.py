"""Streaming jobs over the betting feed."""

from pyspark.sql import DataFrame

from freshet.plans.betting import views
from freshet.sources.inputs import feed_inputs
from freshet.sources.source import Source
from freshet.streaming.batch import Batch
from freshet.streaming.job import Job
from freshet.streaming.native import AggregateJob

USER_KEYS = ("user_id",)


class PositionRiskJob(Job):
    """Value each betting position at its latest market price and assign a risk level."""

    inputs = feed_inputs("betting_feed", "position", "price")
    append_tables = ("positions", "prices")
    keyed_tables = {
        "latest_price": views.POSITION_KEYS,
        "latest_by_bookmaker": views.POSITION_BOOKMAKER_KEYS,
        "position_overview": views.POSITION_KEYS,
        "bookmaker_latest_prices": views.POSITION_KEYS,
        "risk_level_summary": ("risk_level",),
    }
    sorted_by = {
        "positions": views.POSITION_KEYS,
        "position_overview": views.POSITION_KEYS,
    }

    def update(self, batch: Batch) -> None:
        batch.append("positions", batch["position"])
        batch.append("prices", batch["price"])
        for table_name in ("latest_price", "latest_by_bookmaker"):
            prices = views.filter_valid_prices(
                batch.written("prices"), self.keyed_tables[table_name]
            )
            batch.keep_latest(table_name, prices, *views.PRICE_RECENCY_COLUMNS)
        batch.enrich(
            "position_overview", views.position_overview, "positions", "latest_price"
        )
        batch.enrich(
            "bookmaker_latest_prices",
            views.bookmaker_prices,
            "positions",
            "latest_by_bookmaker",
        )
        risk_deltas = views.risk_level_deltas(batch.delta("position_overview"))
        batch.accumulate(
            "risk_level_summary", risk_deltas, finish=views.occupied_risk_levels
        )


class BettingBehaviorJob(Job):
    """Maintain a table of bettors with high exposure and negative average profit."""

    inputs = feed_inputs("betting_feed", "profile", "bet", "position")
    append_tables = ("profiles",)
    keyed_tables = {
        "betting_patterns": USER_KEYS,
        "exposure": USER_KEYS,
        "high_risk_users": USER_KEYS,
    }
    sorted_by = {"profiles": USER_KEYS}

    def update(self, batch: Batch) -> None:
        batch.append("profiles", batch["profile"])
        batch.accumulate(
            "betting_patterns",
            views.bet_totals(batch["bet"]),
            finish=views.betting_patterns,
        )
        batch.accumulate("exposure", views.exposure(batch["position"]))
        batch.enrich(
            "high_risk_users",
            views.high_risk_users,
            "profiles",
            "exposure",
            "betting_patterns",
        )


class BettingPatternsJob(AggregateJob):
    """Maintain wins, losses and profit per bettor, with no cutoff for late-arriving bets."""

    keyed_tables = {"betting_patterns": USER_KEYS}

    def result(self, streams: Source) -> DataFrame:
        return views.betting_patterns(
            views.bet_totals(streams.feed("betting_feed", "bet"))
        )
