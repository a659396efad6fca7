"""Web shop pipeline: clean a raw order file and build a star schema and three reports from it."""
