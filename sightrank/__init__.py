"""Top items per location from camera detections, as PySpark DataFrame jobs.

See ``sightrank.jobs`` for ready-to-run jobs and ``sightrank.plans.ranking_job``
for the ranking job itself.
"""

__version__ = "0.1.0"
