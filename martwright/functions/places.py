"""Province name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from martwright.functions.text import map_labels, title_case

# Canonical province names with their English, abbreviated and Thai aliases.
PROVINCES = {
    "Chonburi": ["chonburi", "chon buri", "ชลบุรี"],
    "Bangkok": ["bangkok", "bkk", "กรุงเทพฯ"],
    "Rayong": ["rayong", "ระยอง"],
    "Chanthaburi": ["chanthaburi", "chantaburi", "จันทบุรี"],
}


def standard_province(text: Column | str) -> Column:
    """Map a known province to its canonical name and title-case any other value. Blank text becomes null."""
    return coalesce(map_labels(text, PROVINCES), title_case(text))
