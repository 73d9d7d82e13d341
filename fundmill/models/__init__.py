"""Risk analytics models trained on positions and the security dimension."""
