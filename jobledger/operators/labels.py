"""Reporting labels per visit: role and shift type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_role(visits: DataFrame) -> DataFrame:
    """Adds ``role``; first match wins: a promoted worker is 'Engineer' from
    the promotion date and 'Assistant' before it; management 'Office';
    role subcontractors 'Sub Contractors'; role assistants 'Assistant'; a
    listed worker with a weekday rate (even 0) 'Engineer'; else 'Unknown'.
    Needs ``day`` and the roster attached."""
    promoted = F.col("promoted_on").isNotNull() & F.col("day").isNotNull()
    role = (F.when(promoted, F.when(F.col("day") >= F.col("promoted_on"), "Engineer").otherwise("Assistant"))
            .when(F.col("management"), "Office")
            .when(F.col("role_subcontractor"), "Sub Contractors")
            .when(F.col("role_assistant"), "Assistant")
            .when(F.col("in_roster") & F.col("weekday_rate").isNotNull(), "Engineer")
            .otherwise("Unknown"))
    return visits.withColumn("role", role)


def assign_shift_type(visits: DataFrame) -> DataFrame:
    """Adds ``shift_type``: 'Night' for workers on the night roster, else
    'Day'; the clock plays no part."""
    return visits.withColumn("shift_type", F.when(F.col("night"), "Night").otherwise("Day"))
