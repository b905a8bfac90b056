"""Default job dates, covering the first half of 2025."""

from datetime import datetime

QUARTER_CLOSE = datetime(2025, 4, 1)
TRAINING_CUTOFF = datetime(2025, 5, 1)
RETENTION_HORIZON = datetime(2025, 6, 1)
RUN_TIME = datetime(2025, 7, 1)
