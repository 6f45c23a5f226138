"""Release gating and analytics for load-test results, on PySpark."""

from loadgate.limits import DEFAULT_LIMITS, GateLimits
from loadgate.session import build_session
from loadgate.sources.tables import Tables

__all__ = ["DEFAULT_LIMITS", "GateLimits", "Tables", "build_session"]
