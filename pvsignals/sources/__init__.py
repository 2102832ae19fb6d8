"""Archive listings, raw report lines, deletion lists and the era layouts that name their fields."""
