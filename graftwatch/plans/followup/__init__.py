"""Adherence to the follow-up visit schedule."""
