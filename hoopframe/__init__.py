"""Basketball player analytics and chat assistant evaluation on Apache Spark."""

from hoopframe.analyst import Analyst
from hoopframe.session import build_session
from hoopframe.sources.tables import read_output

__all__ = ["Analyst", "build_session", "read_output"]
