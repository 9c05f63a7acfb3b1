"""Analytics over event streams and changing tables, on Apache Spark."""

from freshet.session import build_session, prepare_session
from freshet.sources.source import Source

__all__ = ["Source", "build_session", "prepare_session"]
