"""Store sales pipeline: load the point-of-sale (POS) log into a star schema with location, product and date dimensions."""
