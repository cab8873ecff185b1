"""Table maintenance for corrected, late-arriving and duplicate uploads."""
