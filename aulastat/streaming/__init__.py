"""Streaming jobs that incrementally update tables under an `output` folder as new files arrive.

CRM rows can arrive months late, and some are duplicated. Late rows must always be counted, so
no job uses a watermark. Results are independent of arrival order and restarts.
"""

from aulastat.streaming.runner import Pace

__all__ = ["Pace"]
