"""Enrolment counts and recruitment trends."""
