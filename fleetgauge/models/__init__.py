"""Models trained on sensor readings and technician verdicts."""
