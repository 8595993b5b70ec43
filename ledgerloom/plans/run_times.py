"""Default run times for the built-in queries. The underlying jobs take the run time as an argument."""

from datetime import datetime

RUN_TIME = datetime(2025, 7, 1)
INCREMENTAL_RUN_TIMES = (datetime(2025, 6, 1), datetime(2025, 6, 16), RUN_TIME)
REBUILD_TIME = datetime(2025, 7, 2)
