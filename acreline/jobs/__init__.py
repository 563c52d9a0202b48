"""Scheduled jobs that span all subject areas: validating the sources and refreshing the stored reports."""
