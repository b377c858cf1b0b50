"""Bike-share station analytics on PySpark, from captured feeds to operational reports."""

from dockledger.functions.geo import ServiceArea
from dockledger.functions.health import Thresholds
from dockledger.session import build_session, configure

__all__ = ["ServiceArea", "Thresholds", "build_session", "configure"]
