"""Inputs: sample SQL, warehouse tables, the rule catalog and JDBC."""
