"""Vendor data sources: live API calls, recorded responses, landed files and tables."""
