"""Composite jobs: the warehouse load, its reports and the warehouse's read queries."""
