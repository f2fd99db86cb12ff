"""Job metrics reporting."""

import logging
from typing import Any

logger = logging.getLogger("marketloom")

Report = dict[str, Any]


def report(job: str, **metrics: Any) -> Report:
    """Log a job's metrics and return them."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return metrics
