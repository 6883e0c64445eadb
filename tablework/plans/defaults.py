"""Defaults shared by the jobs.

The extracts cover activity up to 2025-12-31, so dates are judged, and new rows
stamped, as of the following midnight unless a caller passes its own instant.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
TODAY = AS_OF.date()
