"""Structured Streaming versions of the calendar import and of plan renewals."""
