"""Warehouse plans: Bronze typing, Silver cleansing, Gold modelling, and the
reports and audits built on them.  Each plan is a function from DataFrames to
a DataFrame; ``tierhouse.plans.warehouse.Warehouse`` wires them to sources."""
