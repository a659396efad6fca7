"""Order feed pipeline: validate batches of order versions, quarantine or merge them into a star schema, and log each run."""
