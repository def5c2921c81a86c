"""The dashboard refresh job and cross-report metrics."""
