"""Job costing and payroll for field-service visit exports, as Spark DataFrame jobs.

The library turns raw jobs and parts exports into costed reports: it groups a
worker's visits into shifts, splits each job's value between the workers who
attended, pays every shift by its scheme and dated rate, charges overhead, and
derives profit, margins, bonuses, pay months, roles and recall attribution.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so one lazy plan covers a whole inbox of exports.
"""

from jobledger.policy import Policy

__all__ = ["Policy"]
