"""Default analysis region and run parameters for jobs."""

from datetime import UTC, datetime

from kerbline.functions.boxes import Box

REGION_NAME = "capital"
REGION_BOX = Box(xmin=503_000, ymin=155_000, xmax=561_000, ymax=200_000)
DEFAULT_BOROUGH = "Marrowgate"

CURRENT_YEAR = 2025
LOAD_TIME = datetime(2026, 7, 1, tzinfo=UTC)
