"""Settings of the awards-night deployment the jobs serve.

They are parameters of the operators; these are the values the jobs run with.
"""

# Sliding windows: 600 s every 10 s; tumbling windows: 10 s; top lists of 10.
WINDOW_SIZE = 600
WINDOW_SLIDE = 10
TUMBLING_SIZE = 10
TOP_K = 10
EARLY_FIRING_SECONDS = 60
MICRO_BATCH_SECONDS = 10

# Configured term lists, by name in the filter_lists table.
DENY_LIST = "top_exclude"
ALLOW_LIST = "fashion_only"
TRACK_LIST = "track_main"

# Replay and recovery ranges.
REPLAY_START, REPLAY_STOP = "2025-03-02 20:00:00", "2025-03-03 04:00:00"
RECOVERY_START, RECOVERY_STOP = "2025-03-03 00:00:00", "2025-03-03 01:00:00"
RECOVERY_CUTOFF = "2025-03-03 00:10:00"

# Series API: the event's start bounds the default range; dashboards show the night.
EVENT_START = "2025-03-02 22:00:00"
DASHBOARD_START, DASHBOARD_STOP = "2025-03-02 22:00:00", "2025-03-03 06:00:00"
REFRESH_START, REFRESH_CACHED_STOP, REFRESH_STOP = (
    "2025-03-02 22:00:00", "2025-03-03 00:59:40", "2025-03-03 01:00:00")
TRENDING_NAMES = 5
