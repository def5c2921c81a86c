"""Import, monitoring and data-quality jobs for multi-centre transplant cohorts, on Apache Spark."""

from graftwatch.study import TRANSPLANT_COHORT, Schedule, Study

__all__ = ["TRANSPLANT_COHORT", "Schedule", "Study"]
