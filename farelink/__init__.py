"""farelink: follow-on trip linking and reporting on Spark.

Load raw taxi trip records, clean them, link each dropoff to the pickups
that follow it within a time window and a square distance box, and report
on those links. Every operator is a lazy DataFrame transformation built
from Spark's own functions.
"""

__version__ = "0.1.0"
