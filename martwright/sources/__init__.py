"""Reading feeds from files and databases, storing warehouse tables, and exporting results."""
