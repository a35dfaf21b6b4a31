"""epiframe: Spark DataFrame analytics for daily, per-location epidemic panels.

The library turns raw report tables (every measure stored as text, with
repeated and revised rows) into clean typed panels, and derives country,
continent and world scorecards, trends, wave peaks, vaccination rollout,
data-quality reports and streaming maintenance jobs from them.  Everything
is expressed as DataFrame transformations so Catalyst plans the work.
"""

__version__ = "0.1.0"
