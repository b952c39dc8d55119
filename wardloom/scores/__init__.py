"""Bedside scores derived from chart events, in local time and in the long format of the assessments table."""
