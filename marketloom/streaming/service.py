"""Analytics service that starts and stops the dashboard and recommendation streams together."""

import threading
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketloom.reporting import logger
from marketloom.sources.topics import Topic
from marketloom.streaming.requests import RECOMMENDATION_INTERVAL, start_recommendations
from marketloom.streaming.statistics import DASHBOARD_INTERVAL, start_dashboard

POLL_SECONDS = 0.05
GRACE_SECONDS = 20


class Service:
    """A group of named streaming queries with a shared lifecycle."""

    def __init__(self, queries: Mapping[str, StreamingQuery]) -> None:
        self.queries = dict(queries)
        self._stop_requested = threading.Event()

    def request_stop(self) -> None:
        """Signal :meth:`wait` to stop the streams. Safe to call from a signal handler or another thread."""
        self._stop_requested.set()

    def wait(self) -> None:
        """Block until all streams terminate or a stop is requested. If one fails, stop the others and raise its error.

        A running batch gets GRACE_SECONDS to finish. An interrupted batch has published either all or none of its
        output, and is replayed on restart.
        """
        try:
            while not self._stop_requested.wait(POLL_SECONDS) and self._is_running():
                self._raise_failure()
            self._raise_failure()
        finally:
            self._stop()

    def _stop(self) -> None:
        deadline = time.monotonic() + GRACE_SECONDS
        while self._is_running():
            for query in self.queries.values():
                if not query.status["isTriggerActive"] or time.monotonic() >= deadline:
                    query.stop()
            time.sleep(POLL_SECONDS)

    def _is_running(self) -> bool:
        return any(query.isActive for query in self.queries.values())

    def _raise_failure(self) -> None:
        for name, query in self.queries.items():
            if (error := query.exception()) is not None:
                logger.error("The %s stream failed", name)
                raise error


def start_analytics(
    products_df: DataFrame,
    requests_df: DataFrame,
    catalog_path: str,
    dashboard_path: str,
    responses: Topic,
    checkpoint: str,
    available_now: bool = False,
) -> Service:
    """Start the dashboard on decoded, approved ``products_df`` and the recommender on raw ``requests_df`` records.

    With ``available_now``, both process the available data and stop; otherwise each uses its default trigger interval.
    """
    dashboard_query = start_dashboard(
        products_df,
        dashboard_path,
        f"{checkpoint}/dashboard",
        None if available_now else DASHBOARD_INTERVAL,
    )
    try:
        interval = None if available_now else RECOMMENDATION_INTERVAL
        recommendations_query = start_recommendations(
            requests_df,
            catalog_path,
            responses,
            f"{checkpoint}/recommendations",
            interval,
        )
    except Exception:
        dashboard_query.stop()
        raise
    return Service(
        {"dashboard": dashboard_query, "recommendations": recommendations_query}
    )
